SELECT ship, lat_max_lat_min, lon_max_lat_min, lon_max_lon_min, lat_max_lon_min, lat_lon_slope, lat_lon_area,
    x_max_x_min, y_max_y_min, y_max_x_min, x_max_y_min, slope, area
FROM ${all_features}
WHERE split = 'train'
