SELECT ship, lat_25, lat_50, lat_75, lon_25, lon_50, lon_75, v_25, v_50, v_75, d_25, d_50, d_75
FROM ${all_features}
WHERE split = 'train'
