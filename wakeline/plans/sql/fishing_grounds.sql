WITH RECURSIVE busy AS (
    SELECT floor(lat * 10)::INT AS cell_lat, floor(lon * 10)::INT AS cell_lon, count(DISTINCT ship) AS vessels
    FROM ${all_fixes}
    WHERE split = 'train' AND valid AND v BETWEEN 1 AND 6
    GROUP BY cell_lat, cell_lon
    QUALIFY vessels >= avg(vessels) OVER ()
), reached (cell_lat, cell_lon, origin) AS (
    SELECT cell_lat, cell_lon, [cell_lat, cell_lon] FROM busy
    UNION
    SELECT b.cell_lat, b.cell_lon, origin
    FROM (SELECT unnest([cell_lat - 1, cell_lat, cell_lat + 1]) AS beside, cell_lon, origin FROM reached) r
    JOIN busy b ON b.cell_lat = beside AND abs(b.cell_lon - r.cell_lon) <= 1
    WHERE origin < [b.cell_lat, b.cell_lon]
)
SELECT cell_lat, cell_lon, vessels, ground[1] AS ground_lat, ground[2] AS ground_lon,
    count(*) OVER (PARTITION BY ground) AS ground_cells
FROM busy JOIN (SELECT cell_lat, cell_lon, min(origin) AS ground FROM reached GROUP BY ALL) USING (cell_lat, cell_lon)
