SELECT ship, fix_time AS tick, lat, lon, true AS observed FROM ${clean_tracks} WHERE epoch(fix_time) % 600 = 0
UNION ALL
SELECT ship, tick,
    prev_lat + (lat - prev_lat) * date_diff('second', prev_fix_time, tick) / seconds,
    prev_lon + (lon - prev_lon) * date_diff('second', prev_fix_time, tick) / seconds,
    false
FROM (
    SELECT *, unnest(range(date_trunc('hour', prev_fix_time), fix_time, INTERVAL 10 MINUTES)) AS tick
    FROM ${legs}
    WHERE seconds <= 3600
)
WHERE tick > prev_fix_time
