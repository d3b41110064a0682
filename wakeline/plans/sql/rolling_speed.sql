SELECT ship, fix_time, count(v) OVER recent AS n, avg(v) OVER recent AS v_mean, max(v) OVER recent AS v_max,
    stddev_samp(v) OVER recent AS v_std
FROM ${clean_tracks}
WINDOW recent AS (PARTITION BY ship ORDER BY fix_time RANGE INTERVAL 3600 SECONDS PRECEDING)
