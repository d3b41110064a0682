SELECT * FROM train_fixes QUALIFY seq = min(seq) OVER (PARTITION BY ship)
