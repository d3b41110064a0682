WITH winners AS (
    SELECT *, strftime(fix_at, '%m%d %H:%M:%S') AS time
    FROM fix_feed
    WHERE fix_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ship, time ORDER BY received_at DESC, report_id DESC) = 1
)
SELECT ship, seq,
    if(report_id IS NULL, f.lat, w.lat) AS lat,
    if(report_id IS NULL, f.lon, w.lon) AS lon,
    if(report_id IS NULL, f.v, w.v) AS v,
    if(report_id IS NULL, f.d, w.d) AS d,
    time, type, if(report_id IS NULL, 'kept', 'updated') AS action
FROM train_fixes f LEFT JOIN winners w USING (ship, time)
UNION ALL
SELECT ship, coalesce(last_seq, 0) + row_number() OVER (PARTITION BY ship ORDER BY fix_at),
    lat, lon, v, d, time, NULL, 'inserted'
FROM winners
ANTI JOIN train_fixes USING (ship, time)
LEFT JOIN (SELECT ship, max(seq) AS last_seq FROM train_fixes GROUP BY ship) USING (ship)
