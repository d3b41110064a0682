WITH amounts AS (
    FROM (SELECT ship, seq, lat, lon, v, d, x, y FROM ${measured_fixes} WHERE split = 'train')
    UNPIVOT INCLUDE NULLS (amount FOR measure IN (lat, lon, v, d, x, y))
)
SELECT ship, a.measure AS col_a, b.measure AS col_b, count(a.amount + b.amount) AS n,
    nullif(corr(a.amount, b.amount), 'NaN') AS corr
FROM amounts a JOIN amounts b USING (ship, seq)
GROUP BY ALL
