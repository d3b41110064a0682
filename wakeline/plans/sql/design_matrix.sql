SELECT split, ship, if(split = 'train' AND type IN ('拖网', '围网', '刺网'), type, NULL) AS type, lat, lon, lat_max,
    lat_min, lat_skew, lat_sum, lon_max, lon_min, lon_std, lon_skew, v_std, v_skew, d_std, lon_25, lon_50,
    lon_75, lat_25, lat_50, lat_75, v_50, v_75, lat_max_lat_min, lon_max_lat_min, lat_max_lon_min,
    lat_lon_slope, dif_second, diff_dis_mean, diff_lon_per_lat_mean, diff_lat_time_seconds_min,
    diff_v_time_seconds_mean, diff_d_time_seconds_mean, diff_lon_zero_mean, diff_lat_zero_mean,
    diff_v_zero_mean, diff_d_zero_mean, diff_lat_pos_mean
FROM ${all_features}
