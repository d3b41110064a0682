-- The design matrix with one row per vessel and feature.
FROM (SELECT * REPLACE (dif_second::DOUBLE AS dif_second) FROM ${design_matrix})
UNPIVOT INCLUDE NULLS (amount FOR name IN (COLUMNS(* EXCLUDE (split, ship, type))))
