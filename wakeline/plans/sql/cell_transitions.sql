SELECT *, moves / sum(moves) OVER (PARTITION BY from_lat, from_lon) AS share
FROM (
    SELECT floor(prev_lat * 10)::INT AS from_lat, floor(prev_lon * 10)::INT AS from_lon,
        floor(lat * 10)::INT AS to_lat, floor(lon * 10)::INT AS to_lon,
        count(*) AS moves, count(DISTINCT ship) AS vessels
    FROM ${legs}
    WHERE seconds <= 3600 AND (from_lat != to_lat OR from_lon != to_lon)
    GROUP BY ALL
)
