SELECT folder, ship, count(*) OVER (PARTITION BY folder, ship) AS deliveries, path, count(*) AS fixes,
    arg_min_null(type, seq) AS type,
    min(lat) AS lat_min, max(lat) AS lat_max, min(lon) AS lon_min, max(lon) AS lon_max, avg(v) AS v_mean
FROM ${ingest_track_files} JOIN (SELECT path, delivered_at FROM track_files) USING (path)
GROUP BY folder, ship, path, delivered_at
QUALIFY row_number() OVER (PARTITION BY folder, ship ORDER BY delivered_at DESC, path DESC) = 1
