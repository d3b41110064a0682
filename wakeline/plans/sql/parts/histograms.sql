-- Ten bins per vessel and measure.
WITH amounts AS (
    FROM (
        SELECT ship, v, d, day(fix_time)::DOUBLE AS day, hour(fix_time)::DOUBLE AS hour,
            minute(fix_time)::DOUBLE AS minute, second(fix_time)::DOUBLE AS second
        FROM ${measured_fixes}
        WHERE split = 'train'
    ) UNPIVOT (amount FOR measure IN (v, d, day, hour, minute, second))
), ranges AS (
    SELECT ship, measure, min(amount) - if(min(amount) = max(amount), 0.5, 0) AS a,
        max(amount) + if(min(amount) = max(amount), 0.5, 0) AS b
    FROM amounts
    GROUP BY ship, measure
), bins AS (
    SELECT ship, measure, bin, a + bin * ((b - a) / 10) AS lo, if(bin = 9, b, a + (bin + 1) * ((b - a) / 10)) AS hi
    FROM (SELECT *, unnest(range(10))::INT AS bin FROM ranges)
)
SELECT ship, measure, bin, lo, hi, count(*) FILTER (amount >= lo AND (amount < hi OR bin = 9)) AS n
FROM bins JOIN amounts USING (ship, measure)
GROUP BY ALL
