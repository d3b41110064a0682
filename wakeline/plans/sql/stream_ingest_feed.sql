SELECT report_id, ship, lat, lon, if(isfinite(v), v, NULL) AS v, if(isfinite(d), d, NULL) AS d, fix_at, received_at,
    date_diff('second', date_trunc('second', fix_at), date_trunc('second', received_at)) AS delay_seconds
FROM ${reports}
WHERE valid AND fix_at IS NOT NULL
