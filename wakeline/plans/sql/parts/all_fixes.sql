-- Both fix tables as stored, with each fix's parsed time and whether its position is valid.
SELECT *,
    CASE WHEN regexp_full_match(time, '[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
        THEN try_strptime('1900' || time, '%Y%m%d %H:%M:%S') END AS fix_time,
    coalesce(abs(lat) < 90 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0), false) AS valid
FROM (SELECT 'train' AS split, * FROM train_fixes UNION ALL BY NAME SELECT 'test' AS split, * FROM test_fixes)
