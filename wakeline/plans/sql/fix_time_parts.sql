SELECT ship, seq, fix_time, fix_time::DATE AS fix_date,
    day(fix_time)::INT AS day, hour(fix_time)::INT AS hour,
    minute(fix_time)::INT AS minute, second(fix_time)::INT AS second
FROM ${all_fixes}
WHERE split = 'train'
