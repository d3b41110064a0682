WITH winners AS (
    SELECT ship, fix_at, CASE WHEN isfinite(COLUMNS('^(lat|lon|v|d)$$')) THEN COLUMNS('^(lat|lon|v|d)$$') END AS "\1"
    FROM fix_feed
    WHERE fix_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ship, fix_at ORDER BY received_at DESC, report_id DESC) = 1
), steps AS (
    SELECT ship,
        lon - lag(lon) OVER track AS diff_lon,
        lat - lag(lat) OVER track AS diff_lat,
        v - lag(v) OVER track AS diff_v,
        d - lag(d) OVER track AS diff_d
    FROM winners
    WINDOW track AS (PARTITION BY ship ORDER BY fix_at)
)
SELECT ship, count(*) AS fixes,
    avg(sqrt(diff_lon ** 2 + diff_lat ** 2)) AS diff_dis_mean,
    max(sqrt(diff_lon ** 2 + diff_lat ** 2)) AS diff_dis_max,
    avg(if(COLUMNS('^(diff_.*)') = 0, 1, 0)) AS "\1_zero_mean"
FROM steps
GROUP BY ship
