SELECT ship, (row_number() OVER (PARTITION BY ship ORDER BY seq))::INT AS place, seq, lat, lon, v, d, time, type
FROM train_fixes
QUALIFY place <= 5
