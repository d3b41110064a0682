WITH winners AS (
    FROM label_reports
    WHERE reported_at IS NOT NULL AND type IN ('拖网', '围网', '刺网')
    QUALIFY row_number() OVER (PARTITION BY ship ORDER BY reported_at DESC, label_id DESC) = 1
)
SELECT coalesce(l.ship, w.ship) AS ship, l.type AS old_type, coalesce(w.type, l.type) AS type, label_id,
    CASE WHEN l.ship IS NULL THEN 'inserted'
        WHEN label_id IS NOT NULL AND l.type IS DISTINCT FROM w.type THEN 'changed' ELSE 'kept' END AS action
FROM ${labels} l FULL JOIN winners w ON l.ship = w.ship
