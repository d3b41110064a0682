SELECT split, ship, lat, lon, v, d, time, type, lat_max, lat_min, lat_mean, lat_std, lat_skew, lat_sum,
    lat_count, lon_max, lon_min, lon_mean, lon_std, lon_skew, lon_sum, v_max, v_min, v_mean, v_std, v_skew,
    v_sum, d_max, d_min, d_mean, d_std, d_skew, d_sum, lon_25, lon_50, lon_75, lat_25, lat_50, lat_75, v_50,
    v_75, d_75, lon_lat_cov, lon_lat_corr, lat_max_lat_min, lon_max_lat_min, lon_max_lon_min, lat_max_lon_min,
    lat_lon_slope, lat_lon_area, mode_hour, day_nunique, dif_time, dif_second, diff_dis_mean, diff_dis_max,
    diff_lon_per_lat_mean, diff_lon_per_lat_max, diff_lon_per_lat_min, diff_dis_time_seconds_mean,
    diff_dis_time_seconds_min, diff_lon_time_seconds_mean, diff_lon_time_seconds_min,
    diff_lat_time_seconds_mean, diff_lat_time_seconds_min, diff_v_time_seconds_mean, diff_v_time_seconds_min,
    diff_d_time_seconds_mean, diff_d_time_seconds_min, diff_lon_zero_mean, diff_lat_zero_mean,
    diff_v_zero_mean, diff_d_zero_mean, diff_lon_pos_mean, diff_lat_pos_mean, diff_v_pos_mean, diff_d_pos_mean
FROM ${all_features}
