SELECT ship, arg_min_null(type, seq) AS type FROM train_fixes GROUP BY ship
