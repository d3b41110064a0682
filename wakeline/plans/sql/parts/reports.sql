-- Each live report once.
SELECT DISTINCT *, coalesce(abs(lat) < 90 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0), false) AS valid
FROM fix_feed
