SELECT ship, seq, label, lat, lon, v, d, x, y, fix_time, fix_time::DATE AS fix_date,
    day(fix_time)::INT AS day, hour(fix_time)::INT AS hour,
    minute(fix_time)::INT AS minute, second(fix_time)::INT AS second
FROM ${measured_fixes}
JOIN (SELECT min(ship) AS ship, type AS label FROM ${training_labels} GROUP BY type) USING (ship)
WHERE split = 'train'
