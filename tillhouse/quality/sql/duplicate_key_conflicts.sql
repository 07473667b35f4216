WITH repeated AS (
    SELECT
        table_name,
        names,
        cells[1] AS key_value,
        CASE WHEN table_name = 'sales' THEN cells[4] END AS second_key,
        count(*) AS n_rows,
        list(DISTINCT cells) AS versions
    FROM staged_rows
    WHERE stage = 'before' AND cells[1] IS NOT NULL AND (table_name <> 'sales' OR cells[4] IS NOT NULL)
    GROUP BY ALL
    HAVING count(*) > 1
),
compared AS (
    SELECT
        *,
        [name FOR name, i IN names IF len([v FOR v IN versions IF v[i] IS DISTINCT FROM versions[1][i]]) > 0]
            AS differing
    FROM repeated
)
SELECT
    table_name,
    key_value,
    second_key,
    n_rows,
    len(versions) AS n_versions,
    coalesce(array_to_string(list_sort(differing), ','), '') AS differing_columns
FROM compared
