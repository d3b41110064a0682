WITH RECURSIVE stops AS (
    SELECT *, row_number() OVER (ORDER BY ship, start_time) AS stop FROM ${track_stops}
), near AS (
    SELECT a.stop, b.stop AS other, b.ship AS other_ship
    FROM stops a JOIN stops b ON b.lat BETWEEN a.lat - 0.005 AND a.lat + 0.005
    WHERE 2 * 6371000 * asin(least(1, sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) <= 500
), core AS (
    SELECT stop FROM near GROUP BY stop HAVING count(DISTINCT other_ship) >= 3
), onward AS (
    FROM near SEMI JOIN core USING (stop)
), reached (stop, origin) AS (
    SELECT stop, stop FROM core WHERE stop NOT IN (SELECT other FROM onward WHERE onward.stop < other)
    UNION
    SELECT other, origin FROM reached JOIN onward USING (stop)
)
SELECT s.ship, s.start_time,
    CASE WHEN s.stop IN (FROM core) THEN 'core' WHEN lowest IS NOT NULL THEN 'border' ELSE 'noise' END AS role,
    anchor.ship AS anchor_ship, anchor.start_time AS anchor_time
FROM stops s
LEFT JOIN (SELECT stop, min(origin) AS lowest FROM reached GROUP BY stop) USING (stop)
LEFT JOIN stops anchor ON anchor.stop = lowest
