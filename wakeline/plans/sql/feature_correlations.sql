WITH amounts AS (FROM ${feature_values} WHERE split = 'train')
SELECT a.name AS name_a, b.name AS name_b, count(a.amount + b.amount) AS n,
    nullif(corr(a.amount, b.amount), 'NaN') AS corr
FROM amounts a JOIN amounts b ON a.ship = b.ship AND a.name < b.name
GROUP BY ALL
