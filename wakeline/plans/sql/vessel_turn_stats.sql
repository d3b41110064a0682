SELECT ship, count(turn) AS turns, avg(turn) AS turn_mean, count(*) FILTER (turn >= 150) AS reversals,
    sqrt(avg(sin(radians(d))) ** 2 + avg(cos(radians(d))) ** 2) AS heading_focus
FROM (SELECT *, if(abs(d - prev_d) > 180, 360 - abs(d - prev_d), abs(d - prev_d)) AS turn FROM ${legs})
GROUP BY ship
