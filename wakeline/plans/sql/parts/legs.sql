-- Every clean fix with the one before it.
SELECT *,
    date_diff('second', prev_fix_time, fix_time) AS seconds,
    CASE WHEN prev_seq IS NOT NULL THEN 2 * 6371000 * asin(least(1, sqrt(sin(radians(lat - prev_lat) / 2) ** 2
        + cos(radians(prev_lat)) * cos(radians(lat)) * sin(radians(lon - prev_lon) / 2) ** 2))) END AS metres
FROM (
    SELECT *, lag(COLUMNS('^(fix_time|seq|lat|lon|v|d)$$')) OVER (PARTITION BY ship ORDER BY fix_time) AS "prev_\1"
    FROM ${clean_tracks}
)
