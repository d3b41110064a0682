SELECT ship, fix_time, row_number() OVER (PARTITION BY ship ORDER BY fix_time) AS place, seq, lat, lon,
    if(v BETWEEN 0 AND 50, v, NULL) AS v, if(d BETWEEN 0 AND 360, d, NULL) AS d
FROM (
    FROM ${all_fixes}
    WHERE split = 'train' AND valid AND fix_time IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY ship, fix_time)
)
