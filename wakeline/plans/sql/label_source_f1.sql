WITH judged AS (
    SELECT coalesce(source, 'unknown') AS source, l.type AS truth, r.type AS pred
    FROM (SELECT DISTINCT * FROM label_reports) r JOIN ${training_labels} l USING (ship)
    WHERE r.type IN ('拖网', '围网', '刺网')
), counted AS (
    SELECT source, type,
        count(*) FILTER (pred = type AND truth = type) AS tp,
        count(*) FILTER (pred = type AND truth != type) AS fp,
        count(*) FILTER (pred != type AND truth = type) AS fn,
        2 * tp / (2 * tp + fp + fn) AS f1
    FROM (SELECT DISTINCT source, unnest([truth, pred]) AS type FROM judged) JOIN judged USING (source)
    GROUP BY source, type
)
SELECT *, avg(f1) OVER (PARTITION BY source) AS macro_f1 FROM counted
