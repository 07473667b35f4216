SELECT
    table_name,
    check_name,
    column_name,
    max(n) FILTER (stage = 'before') AS n_before,
    coalesce(max(n) FILTER (stage = 'after'), 0) AS n_after,
    n_after - n_before AS difference
FROM staged_profile
GROUP BY table_name, check_name, column_name
