-- The design matrix, computed afresh with the merged tracks in place of the stored ones.
WITH merged AS ${merge_feed_into_tracks}
SELECT ship, fixes, ship IN (SELECT ship FROM fix_feed WHERE fix_at IS NOT NULL) AS refreshed,
    features.* EXCLUDE (split, ship, type)
FROM (WITH train_fixes AS (SELECT * EXCLUDE (action) FROM merged) FROM ${design_matrix}) features
JOIN (SELECT ship, count(*) AS fixes FROM merged GROUP BY ship) USING (ship)
WHERE split = 'train'
