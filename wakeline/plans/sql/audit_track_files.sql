WITH files AS (SELECT path, count(*) OVER (PARTITION BY content) - 1 AS copies FROM track_files),
lines AS (SELECT *, if(outcome = 'accepted', try_cast(field[1] AS BIGINT), NULL) AS ship FROM ${file_lines})
SELECT path, count(seq) AS lines,
    count(*) FILTER (outcome = 'accepted') AS accepted,
    count(*) FILTER (outcome = 'bad_fields') AS bad_fields,
    count(*) FILTER (outcome = 'bad_ship') AS bad_ship,
    count(*) FILTER (outcome = 'bad_number') AS bad_number,
    count(DISTINCT ship) AS ships,
    ships = 1 AND string_split(path, '/')[-1] = min(ship) || '.csv' AS name_ok,
    copies
FROM files LEFT JOIN lines USING (path)
GROUP BY path, copies
