WITH positions AS (
    SELECT ship, time_bucket(INTERVAL 10 MINUTES, fix_time) AS slot,
        arg_min(lat, fix_time) AS lat, arg_min(lon, fix_time) AS lon
    FROM ${clean_tracks}
    WHERE v >= 1
    GROUP BY ALL
), distances AS (
    SELECT a.ship AS ship_a, b.ship AS ship_b, slot,
        2 * 6371000 * asin(least(1, sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) AS metres
    FROM positions a JOIN positions b USING (slot)
    WHERE a.ship < b.ship
)
SELECT ship_a, ship_b, count(*) AS slots, min(slot) AS first_slot, max(slot) AS last_slot, avg(metres) AS mean_metres
FROM distances
WHERE metres <= 500
GROUP BY ship_a, ship_b
HAVING slots >= 3
