SELECT ship, report_id, lat, lon, v, d, fix_at, received_at
FROM ${reports}
WHERE valid AND fix_at <= received_at
QUALIFY row_number() OVER (PARTITION BY ship ORDER BY fix_at DESC, received_at DESC, report_id DESC) = 1
