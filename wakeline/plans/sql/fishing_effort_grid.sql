SELECT type, month(prev_fix_time)::INT AS month,
    floor(prev_lat * 10)::INT AS cell_lat, floor(prev_lon * 10)::INT AS cell_lon,
    sum(seconds)::BIGINT AS seconds, count(DISTINCT ship) AS vessels
FROM ${legs} JOIN ${training_labels} USING (ship)
WHERE prev_v BETWEEN 1 AND 6 AND seconds <= 3600
GROUP BY ALL
