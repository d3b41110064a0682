-- Every line after a file's header, with its fields and its outcome.
SELECT *,
    CASE WHEN len(field) != 7 THEN 'bad_fields'
        WHEN NOT regexp_full_match(field[1], '[0-9]{1,18}') THEN 'bad_ship'
        WHEN list_bool_and([regexp_full_match(number, '|NaN|[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            FOR number IN field[2:5]]) THEN 'accepted'
        ELSE 'bad_number' END AS outcome
FROM (
    SELECT path, folder, delivered_at, generate_subscripts(lines, 1) - 1 AS seq, string_split(unnest(lines), ',') AS field
    FROM (SELECT *, regexp_extract_all(content, '[^\r\n]+') AS lines FROM track_files)
)
WHERE seq > 0
