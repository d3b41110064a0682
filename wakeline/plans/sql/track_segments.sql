SELECT ship, segment, min(fix_time) AS start_time, max(fix_time) AS end_time, count(*) AS fixes,
    coalesce(sum(leg) FILTER (seconds <= 3600), 0) AS metres,
    arg_min_null(seconds, fix_time) AS gap_seconds, arg_min_null(leg, fix_time) AS gap_metres
FROM (
    SELECT ship, fix_time, seconds, metres AS leg,
        1 + count(*) FILTER (seconds > 3600) OVER (PARTITION BY ship ORDER BY fix_time) AS segment
    FROM ${legs}
)
GROUP BY ship, segment
