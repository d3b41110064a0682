SELECT ship, lon_lat_cov, lon_lat_corr, xy_cov, xy_corr
FROM ${all_features}
WHERE split = 'train'
