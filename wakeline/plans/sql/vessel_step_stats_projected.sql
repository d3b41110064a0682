SELECT ship, dis_mean, dis_max, dis_min, x_sec_mean, x_sec_max, x_sec_min, y_sec_mean, y_sec_max, y_sec_min,
    x_pos_mean, y_pos_mean, x_zero_mean, y_zero_mean, v_zero_mean, d_zero_mean, lon_zero_mean, lat_zero_mean
FROM ${all_features}
WHERE split = 'train'
