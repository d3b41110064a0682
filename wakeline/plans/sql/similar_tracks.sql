WITH cells AS (SELECT *, count(*) OVER (PARTITION BY split, ship) AS size FROM ${vessel_cells}),
scored AS (
    SELECT a.ship, b.ship AS train_ship, count(*) AS shared, count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM cells a JOIN cells b USING (cell_lat, cell_lon)
    WHERE a.split = 'test' AND b.split = 'train'
    GROUP BY a.ship, b.ship, a.size, b.size
)
SELECT s.ship, (row_number() OVER (PARTITION BY s.ship ORDER BY jaccard DESC, train_ship))::INT AS rank,
    train_ship, shared, jaccard, type
FROM scored s JOIN ${labels} l ON l.ship = train_ship
QUALIFY rank <= 5
