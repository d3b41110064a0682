SELECT ship, diff_dis_mean, diff_dis_max, diff_lon_per_lat_mean, diff_lon_per_lat_max, diff_lon_per_lat_min,
    diff_dis_time_seconds_mean, diff_dis_time_seconds_min, diff_lon_time_seconds_mean,
    diff_lon_time_seconds_min, diff_lat_time_seconds_mean, diff_lat_time_seconds_min,
    diff_v_time_seconds_mean, diff_v_time_seconds_min, diff_d_time_seconds_mean, diff_d_time_seconds_min
FROM ${all_features}
WHERE split = 'train'
