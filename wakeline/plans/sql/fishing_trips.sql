WITH stays AS (
    FROM ${track_stops} JOIN ${anchorages} USING (ship, start_time) WHERE role != 'noise'
), placed AS (
    SELECT f.ship, fix_time, v, f.metres AS leg, anchor_ship, anchor_time, coalesce(f.seconds <= 86400, false) AS linked
    FROM ${legs} f LEFT JOIN stays s ON f.ship = s.ship AND fix_time BETWEEN start_time AND end_time
), neighboured AS (
    SELECT *,
        if(linked, lag(anchor_ship) OVER track, NULL) AS ship_before,
        if(linked, lag(anchor_time) OVER track, NULL) AS time_before,
        if(lead(linked) OVER track, lead(anchor_ship) OVER track, NULL) AS ship_after,
        if(lead(linked) OVER track, lead(anchor_time) OVER track, NULL) AS time_after,
        NOT linked OR ship_before IS NOT NULL AS opens
    FROM placed
    WINDOW track AS (PARTITION BY ship ORDER BY fix_time)
), runs AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY ship ORDER BY fix_time) AS run
    FROM neighboured
    WHERE anchor_ship IS NULL
)
SELECT ship, row_number() OVER (PARTITION BY ship ORDER BY run) AS trip,
    min(fix_time) AS start_time, max(fix_time) AS end_time, count(*) AS fixes, sum(if(opens, 0, leg)) AS metres,
    arg_min_null(ship_before, fix_time) AS from_anchor_ship, arg_min_null(time_before, fix_time) AS from_anchor_time,
    arg_max_null(ship_after, fix_time) AS to_anchor_ship, arg_max_null(time_after, fix_time) AS to_anchor_time
FROM runs
GROUP BY ship, run
HAVING max(v) >= 1
