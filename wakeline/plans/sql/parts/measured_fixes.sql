-- Fixes with non-finite readings as null, and their Mercator position.
SELECT * EXCLUDE (e),
    6378137 * radians(lon) AS x,
    CASE WHEN abs(lat) < 90 THEN 6378137 * ln(tan(pi() / 4 + radians(lat) / 2)
        * pow((1 - e * sin(radians(lat))) / (1 + e * sin(radians(lat))), e / 2)) END AS y
FROM (
    SELECT * REPLACE (
        if(isfinite(lat), lat, NULL) AS lat,
        if(isfinite(lon), lon, NULL) AS lon,
        if(isfinite(v), v, NULL) AS v,
        if(isfinite(d), d, NULL) AS d
    ), sqrt(pow(6378137, 2) - pow(6356752.3142, 2)) / 6378137 AS e
    FROM ${all_fixes}
)
