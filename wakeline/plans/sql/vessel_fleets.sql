WITH RECURSIVE links AS (
    SELECT unnest([ship_a, ship_b]) AS ship, unnest([ship_b, ship_a]) AS partner FROM ${vessel_encounters}
), reached (ship, origin) AS (
    SELECT DISTINCT ship, ship FROM train_fixes
    UNION
    SELECT partner, origin FROM reached JOIN links USING (ship) WHERE origin < partner
)
SELECT ship, fleet, count(*) OVER (PARTITION BY fleet) AS fleet_size, coalesce(n, 0) AS partners
FROM (SELECT ship, min(origin) AS fleet FROM reached GROUP BY ship)
LEFT JOIN (SELECT ship, count(*) AS n FROM links GROUP BY ship) USING (ship)
