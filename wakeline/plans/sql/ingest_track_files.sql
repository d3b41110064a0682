SELECT path, seq, folder, try_cast(field[1] AS BIGINT) AS ship,
    if(isfinite(try_cast(field[2] AS DOUBLE)), try_cast(field[2] AS DOUBLE), NULL) AS lat,
    if(isfinite(try_cast(field[3] AS DOUBLE)), try_cast(field[3] AS DOUBLE), NULL) AS lon,
    if(isfinite(try_cast(field[4] AS DOUBLE)), try_cast(field[4] AS DOUBLE), NULL) AS v,
    if(isfinite(try_cast(field[5] AS DOUBLE)), try_cast(field[5] AS DOUBLE), NULL) AS d,
    nullif(field[6], '') AS time, nullif(field[7], '') AS type
FROM ${file_lines}
WHERE outcome = 'accepted'
