-- Every feature of every vessel. An expression with COLUMNS is repeated for each column that matches.
WITH blocks AS (
    SELECT split, ship, count(*) AS fixes,
        arg_min_null(COLUMNS('^(lat|lon|v|d|x|y|time|type)$$'), seq) AS "first_\1",
        max(COLUMNS('^(lat|lon|v|d|x|y)$$')) AS "\1_max",
        min(COLUMNS('^(lat|lon|v|d|x|y)$$')) AS "\1_min",
        avg(COLUMNS('^(lat|lon|v|d|x|y)$$')) AS "\1_mean",
        stddev_samp(COLUMNS('^(lat|lon|v|d|x|y)$$')) AS "\1_std",
        coalesce(sum(COLUMNS('^(lat|lon|v|d|x|y)$$')), 0) AS "\1_sum",
        count(COLUMNS('^(lat|lon|v|d|x|y)$$')) AS "\1_count",
        quantile_cont(COLUMNS('^(lat|lon|v|d|x|y)$$'), 0.25) AS "\1_25",
        quantile_cont(COLUMNS('^(lat|lon|v|d|x|y)$$'), 0.5) AS "\1_50",
        quantile_cont(COLUMNS('^(lat|lon|v|d|x|y)$$'), 0.75) AS "\1_75",
        covar_samp(lon, lat) AS lon_lat_cov,
        nullif(corr(lon, lat), 'NaN') AS lon_lat_corr,
        covar_samp(x, y) AS xy_cov,
        nullif(corr(x, y), 'NaN') AS xy_corr,
        count(DISTINCT day(fix_time)) AS day_nunique,
        date_diff('second', min(fix_time), max(fix_time)) AS dif_time,
        avg(COLUMNS('^(diff_dis|dis|diff_lon_per_lat|.*_time_seconds|._sec)$$')) AS "\1_mean",
        max(COLUMNS('^(diff_dis|dis|diff_lon_per_lat|.*_time_seconds|._sec)$$')) AS "\1_max",
        min(COLUMNS('^(diff_dis|dis|diff_lon_per_lat|.*_time_seconds|._sec)$$')) AS "\1_min",
        avg(if(COLUMNS('^(diff_(lat|lon|v|d))$$') = 0, 1, 0)) AS "\1_zero_mean",
        avg(if(COLUMNS('^(diff_(lat|lon|v|d))$$') > 0, 1, 0)) AS "\1_pos_mean",
        sum(if(COLUMNS('^diff_(lat|lon|v|d|x|y)$$') = 0, 1, 0)) / nullif(count(*) - 1, 0) AS "\1_zero_mean",
        sum(if(COLUMNS('^diff_(x|y)$$') > 0, 1, 0)) / nullif(count(*) - 1, 0) AS "\1_pos_mean"
    FROM ${steps}
    GROUP BY split, ship
), deviations AS (
    SELECT *, amount - favg(amount) OVER (PARTITION BY split, ship, measure) AS deviation
    FROM (SELECT split, ship, lat, lon, v, d, x, y FROM ${measured_fixes})
    UNPIVOT (amount FOR measure IN (lat, lon, v, d, x, y))
), skews AS (
    SELECT split, ship, measure || '_skew' AS name,
        CASE WHEN count(*) < 3 THEN NULL WHEN min(amount) = max(amount) THEN 0
            ELSE sqrt(count(*) * (count(*) - 1)) / (count(*) - 2) * avg(deviation ** 3) / avg(deviation ** 2) ** 1.5
        END AS skew
    FROM deviations
    GROUP BY split, ship, measure
), busiest AS (
    SELECT split, ship, hour(fix_time) AS mode_hour
    FROM ${all_fixes}
    WHERE fix_time IS NOT NULL
    GROUP BY split, ship, mode_hour
    QUALIFY row_number() OVER (PARTITION BY split, ship ORDER BY count(*) DESC, mode_hour) = 1
)
SELECT *,
    COLUMNS('^first_(.*)') AS "\1",
    dif_time % 86400 AS dif_second,
    lat_max - lat_min AS lat_max_lat_min,
    lat_max - lon_min AS lat_max_lon_min,
    lon_max - lat_min AS lon_max_lat_min,
    lon_max - lon_min AS lon_max_lon_min,
    x_max - x_min AS x_max_x_min,
    x_max - y_min AS x_max_y_min,
    y_max - x_min AS y_max_x_min,
    y_max - y_min AS y_max_y_min,
    lat_max_lat_min / if(lon_max_lon_min = 0, 0.001, lon_max_lon_min) AS lat_lon_slope,
    lat_max_lat_min * lon_max_lon_min AS lat_lon_area,
    y_max_y_min / if(x_max_x_min = 0, 0.001, x_max_x_min) AS slope,
    x_max_x_min * y_max_y_min AS area
FROM blocks
LEFT JOIN (
    FROM skews PIVOT (any_value(skew) FOR name IN ('lat_skew', 'lon_skew', 'v_skew', 'd_skew', 'x_skew', 'y_skew'))
) USING (split, ship)
LEFT JOIN busiest USING (split, ship)
