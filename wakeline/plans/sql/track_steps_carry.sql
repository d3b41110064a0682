SELECT *, sqrt(diff_lon * diff_lon + diff_lat * diff_lat) AS diff_dis
FROM (
    SELECT ship, seq, lag(ship) OVER everything AS prev_ship,
        lon - lag(lon) OVER everything AS diff_lon,
        lat - lag(lat) OVER everything AS diff_lat,
        v - lag(v) OVER everything AS diff_v,
        d - lag(d) OVER everything AS diff_d,
        date_diff('second', lag(fix_time) OVER everything, fix_time) AS time_seconds
    FROM ${measured_fixes}
    WHERE split = 'train'
    WINDOW everything AS (ORDER BY ship, seq)
)
