SELECT DISTINCT split, ship, floor(lat * 10)::INT AS cell_lat, floor(lon * 10)::INT AS cell_lon
FROM ${all_fixes}
WHERE valid
