SELECT ship, piece, count(*)::INT AS n, list({seq: seq, lon: lon, lat: lat, x: x, y: y} ORDER BY seq) AS points
FROM (
    SELECT *, (row_number() OVER (PARTITION BY ship ORDER BY seq) - 1) // 1000 AS piece
    FROM ${measured_fixes}
    WHERE split = 'train' AND lon IS NOT NULL AND abs(lat) < 90
)
GROUP BY ship, piece
