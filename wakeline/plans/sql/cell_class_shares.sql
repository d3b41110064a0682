WITH cells AS ${vessel_cells},
visitors AS (FROM cells JOIN ${training_labels} USING (ship) WHERE split = 'train'),
visits AS (
    SELECT c.split, c.ship, v.type FROM cells c JOIN visitors v USING (cell_lat, cell_lon) WHERE c.ship != v.ship
)
SELECT split, ship, count(type) AS visits, avg((type = '拖网')::INT) AS share_trawl,
    avg((type = '围网')::INT) AS share_seine, avg((type = '刺网')::INT) AS share_gillnet
FROM (SELECT DISTINCT split, ship FROM ${all_fixes}) LEFT JOIN visits USING (split, ship)
GROUP BY split, ship
