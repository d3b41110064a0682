SELECT ship, fix_time, seq, prev_seq, seconds, metres, metres / seconds * 3600 / 1852 AS knots
FROM ${legs}
WHERE knots > 50
