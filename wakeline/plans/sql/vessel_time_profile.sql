SELECT ship, mode_hour, day_nunique, dif_time, dif_second
FROM ${all_features}
WHERE split = 'train'
