SELECT window_start, coalesce(type, 'unknown') AS type, count(*) AS reports, count(DISTINCT ship) AS vessels,
    count(DISTINCT ship) FILTER (v BETWEEN 1 AND 50) AS under_way
FROM (
    SELECT *, date_trunc('hour', fix_at) - to_hours(unnest(range(6))) AS window_start
    FROM ${reports}
    WHERE fix_at IS NOT NULL
) LEFT JOIN ${training_labels} USING (ship)
GROUP BY ALL
