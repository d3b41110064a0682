WITH moments AS (
    SELECT DISTINCT ship, date_trunc('second', fix_at) AS moment FROM fix_feed WHERE fix_at IS NOT NULL
), gaps AS (
    SELECT *, date_diff('second', lag(moment) OVER (PARTITION BY ship ORDER BY moment), moment) AS gap FROM moments
)
SELECT ship, min(moment) AS start_at, max(moment) AS end_at, count(*) AS fixes
FROM (SELECT *, count(*) FILTER (gap > 3600) OVER (PARTITION BY ship ORDER BY moment) AS spell FROM gaps)
GROUP BY ship, spell
