SELECT ship, fix_time::DATE AS fix_date, count(*) AS fixes, avg(v) AS v_mean, max(v) AS v_max,
    min(lat) AS lat_min, max(lat) AS lat_max, min(lon) AS lon_min, max(lon) AS lon_max,
    coalesce(sum(metres) FILTER (seconds <= 3600), 0) AS metres
FROM ${legs}
GROUP BY ALL
