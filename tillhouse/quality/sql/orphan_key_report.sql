SELECT table_name, column_name, cell AS key_value, count(*) AS n_rows
FROM staged_references
WHERE stage = 'before' AND is_orphan
GROUP BY ALL
