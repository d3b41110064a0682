SELECT type, count(*) AS vessels, count(*) / sum(count(*)) OVER () AS share,
    (row_number() OVER (ORDER BY count(*) DESC, type))::INT AS rank
FROM ${labels}
WHERE type IS NOT NULL
GROUP BY type
