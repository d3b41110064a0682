SELECT split, ship, piece, count(*)::INT AS tokens,
    string_agg(floor(lat * 10)::INT || '_' || floor(lon * 10)::INT, ' ' ORDER BY seq) AS sentence
FROM (
    SELECT *, (row_number() OVER (PARTITION BY split, ship ORDER BY seq) - 1) // 1000 AS piece
    FROM ${all_fixes}
    WHERE valid
)
GROUP BY split, ship, piece
