SELECT ship, seq, diff_lon, diff_lat, diff_v, diff_d, time_seconds, diff_dis, diff_lon_per_lat,
    diff_dis_time_seconds, diff_lon_time_seconds, diff_lat_time_seconds, diff_v_time_seconds,
    diff_d_time_seconds
FROM ${steps}
WHERE split = 'train'
