-- Every fix with its changes since the vessel's previous line.
SELECT *,
    sqrt(diff_lon * diff_lon + diff_lat * diff_lat) AS diff_dis,
    sqrt(diff_x * diff_x + diff_y * diff_y) AS dis,
    diff_lon / if(diff_lat = 0, 0.001, diff_lat) AS diff_lon_per_lat,
    abs(diff_dis) / nullif(time_seconds, 0) AS diff_dis_time_seconds,
    abs(diff_lon) / nullif(time_seconds, 0) AS diff_lon_time_seconds,
    abs(diff_lat) / nullif(time_seconds, 0) AS diff_lat_time_seconds,
    abs(diff_v) / nullif(time_seconds, 0) AS diff_v_time_seconds,
    abs(diff_d) / nullif(time_seconds, 0) AS diff_d_time_seconds,
    abs(diff_x) / nullif(time_seconds, 0) AS x_sec,
    abs(diff_y) / nullif(time_seconds, 0) AS y_sec
FROM (
    SELECT *,
        lon - lag(lon) OVER track AS diff_lon,
        lat - lag(lat) OVER track AS diff_lat,
        v - lag(v) OVER track AS diff_v,
        d - lag(d) OVER track AS diff_d,
        x - lag(x) OVER track AS diff_x,
        y - lag(y) OVER track AS diff_y,
        date_diff('second', lag(fix_time) OVER track, fix_time) AS time_seconds
    FROM ${measured_fixes}
    WINDOW track AS (PARTITION BY split, ship ORDER BY seq)
)
