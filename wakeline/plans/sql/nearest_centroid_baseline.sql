WITH banded AS (
    SELECT split, ship, list(least(floor(v), 11)) AS bands FROM ${all_fixes} WHERE v BETWEEN 0 AND 50 GROUP BY ALL
), profiles AS (
    SELECT split, ship, if(split = 'train', type, NULL) AS type, band,
        len([b FOR b IN bands IF b = band]) / len(bands) AS share
    FROM (SELECT *, unnest(range(12)) AS band FROM banded) LEFT JOIN ${training_labels} USING (ship)
), centroids AS (
    SELECT type AS pred, band, avg(share) AS centre FROM profiles WHERE type IS NOT NULL GROUP BY ALL
)
SELECT split, ship, type, pred, sqrt(sum((share - centre) ** 2)) AS distance
FROM profiles LEFT JOIN centroids USING (band)
GROUP BY split, ship, type, pred
QUALIFY row_number() OVER (PARTITION BY split, ship ORDER BY distance, pred) = 1
