SELECT l.type, hour, count(*) AS fixes, count(DISTINCT ship) AS vessels, avg(v) AS v_mean,
    avg(if(v < 0.5, 1, 0)) AS still_share, sum(v / own_fixes) / count(DISTINCT ship) AS vessel_v_mean
FROM (
    SELECT ship, v, hour(fix_time)::INT AS hour, count(*) OVER (PARTITION BY ship, hour(fix_time)) AS own_fixes
    FROM ${all_fixes}
    WHERE split = 'train' AND fix_time IS NOT NULL AND v BETWEEN 0 AND 50
) JOIN ${training_labels} l USING (ship)
GROUP BY ALL
