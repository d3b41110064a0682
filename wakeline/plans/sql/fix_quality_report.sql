SELECT split, ship, count(*) AS fixes,
    count(*) FILTER (NOT valid) AS bad_position,
    count(*) - count(*) FILTER (v BETWEEN 0 AND 50) AS bad_speed,
    count(*) - count(*) FILTER (d BETWEEN 0 AND 360) AS bad_heading,
    count(*) - count(fix_time) AS bad_time,
    count(*) - count(DISTINCT (lat, lon, v, d, time, type)) AS repeated,
    count(DISTINCT type) AS labels,
    count(*) FILTER (fix_time > earlier) AS forward,
    count(*) FILTER (fix_time < earlier) AS backward
FROM (SELECT *, lag(fix_time) OVER (PARTITION BY split, ship ORDER BY seq) AS earlier FROM ${all_fixes})
GROUP BY split, ship
