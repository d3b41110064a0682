WITH amounts AS (
    SELECT ship, measure, if(isfinite(reading), reading, NULL) AS amount
    FROM ${reports} UNPIVOT INCLUDE NULLS (reading FOR measure IN (lat, lon, v, d))
), moments AS (
    SELECT ship, count(*) AS reports, measure, count(amount) AS n, max(amount) AS high, min(amount) AS low,
        avg(amount) AS mean, stddev_samp(amount) AS std,
        CASE WHEN n < 3 THEN NULL WHEN low = high THEN 0
            ELSE sqrt(n * (n - 1)) / (n - 2) * avg(deviation ** 3) / avg(deviation ** 2) ** 1.5 END AS skew
    FROM (SELECT *, amount - favg(amount) OVER (PARTITION BY ship, measure) AS deviation FROM amounts)
    GROUP BY ship, measure
)
SELECT * FROM moments PIVOT (
    max(high) AS max, max(low) AS min, max(mean) AS mean, max(std) AS std, max(skew) AS skew
    FOR measure IN ('lat', 'lon', 'v', 'd') GROUP BY ship, reports
)
