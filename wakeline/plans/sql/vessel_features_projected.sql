SELECT split, ship, lat, lon, v, d, time, type, x, y, x_max, x_min, x_mean, x_std, x_skew, x_count, y_max,
    y_min, y_mean, y_skew, v_mean, v_std, v_skew, d_mean, d_std, d_sum, lat_max, lat_min, lat_mean, lat_std,
    lat_skew, lat_sum, lon_max, lon_min, lon_mean, lon_skew, x_25, x_50, x_75, y_25, y_50, y_75, v_25, v_50,
    v_75, d_50, d_75, xy_cov, xy_corr, lon_lat_cov, lon_lat_corr, x_max_x_min, y_max_y_min, y_max_x_min,
    x_max_y_min, slope, area, lat_max_lat_min, lon_max_lat_min, lon_max_lon_min, lat_max_lon_min,
    lat_lon_slope, lat_lon_area, mode_hour, day_nunique, dif_time, dif_second, dis_mean, dis_max, dis_min,
    x_pos_mean, y_pos_mean, x_zero_mean, y_zero_mean, v_zero_mean, d_zero_mean, lon_zero_mean, lat_zero_mean
FROM ${all_features}
