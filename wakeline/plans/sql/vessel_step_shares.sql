SELECT ship, diff_lon_zero_mean, diff_lat_zero_mean, diff_v_zero_mean, diff_d_zero_mean, diff_lon_pos_mean,
    diff_lat_pos_mean, diff_v_pos_mean, diff_d_pos_mean
FROM ${all_features}
WHERE split = 'train'
