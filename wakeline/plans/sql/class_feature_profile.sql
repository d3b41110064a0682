SELECT type, name, count(amount) AS n, avg(amount) AS mean, stddev_samp(amount) AS std, median(amount) AS median,
    min(amount) AS min, max(amount) AS max
FROM ${feature_values}
WHERE type IS NOT NULL
GROUP BY type, name
