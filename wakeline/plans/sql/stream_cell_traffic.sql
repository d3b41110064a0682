SELECT date_trunc('hour', fix_at) AS hour_start, floor(lat * 10)::INT AS cell_lat, floor(lon * 10)::INT AS cell_lon,
    count(*) AS reports, count(DISTINCT ship) AS vessels, avg(v) FILTER (v BETWEEN 0 AND 50) AS v_mean
FROM ${reports}
WHERE valid AND fix_at BETWEEN received_at - INTERVAL 6 HOURS AND received_at + INTERVAL 6 HOURS
GROUP BY ALL
