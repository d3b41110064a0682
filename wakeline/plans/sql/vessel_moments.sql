SELECT ship, lat_max, lat_min, lat_mean, lat_std, lat_skew, lat_sum, lat_count, lon_max, lon_min, lon_mean,
    lon_std, lon_skew, lon_sum, lon_count, v_max, v_min, v_mean, v_std, v_skew, v_sum, v_count, d_max, d_min,
    d_mean, d_std, d_skew, d_sum, d_count
FROM ${all_features}
WHERE split = 'train'
