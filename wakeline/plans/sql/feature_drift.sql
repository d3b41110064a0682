WITH shares AS (
    SELECT *,
        count(train) OVER up_to / nullif(count(train) OVER feature, 0) AS train_share,
        count(test) OVER up_to / nullif(count(test) OVER feature, 0) AS test_share
    FROM (
        SELECT name, amount, if(split = 'train', amount, NULL) AS train, if(split = 'test', amount, NULL) AS test
        FROM ${feature_values}
    )
    WINDOW feature AS (PARTITION BY name), up_to AS (PARTITION BY name ORDER BY round(amount, 9))
)
SELECT name, count(train) AS n_train, count(test) AS n_test, avg(train) AS mean_train, avg(test) AS mean_test,
    max(abs(train_share - test_share)) AS ks
FROM shares
GROUP BY name
