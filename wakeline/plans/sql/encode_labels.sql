SELECT ship, type, code, type AS decoded
FROM ${labels}
LEFT JOIN (
    SELECT type, (row_number() OVER (ORDER BY min(ship)) - 1)::INT AS code
    FROM ${labels}
    WHERE type IS NOT NULL
    GROUP BY type
) USING (type)
