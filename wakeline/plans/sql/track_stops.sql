SELECT ship, min(fix_time) AS start_time, max(fix_time) AS end_time,
    date_diff('second', start_time, end_time) AS seconds, count(*) AS fixes,
    arg_min(lat, fix_time) AS lat, arg_min(lon, fix_time) AS lon
FROM (
    SELECT ship, fix_time, lat, lon, v,
        sum(if(v < 0.5 AND prev_v < 0.5 AND seconds <= 3600, 0, 1)) OVER (PARTITION BY ship ORDER BY fix_time) AS run
    FROM ${legs}
)
WHERE v < 0.5
GROUP BY ship, run
HAVING seconds >= 1800
