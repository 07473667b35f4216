SELECT
    stage,
    table_name,
    unnest(names) AS column_name,
    unnest(cells) AS cell,
    names[1] AS id_column
FROM staged_rows
