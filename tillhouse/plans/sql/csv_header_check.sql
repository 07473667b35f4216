WITH checked AS (
    SELECT
        *,
        [n FOR n IN expected IF NOT list_contains(names, n)] AS missing,
        [n FOR n IN names IF NOT list_contains(expected, n)] AS extra,
        [n FOR n IN names IF len([m FOR m IN names IF m = n]) > 1] AS colliding
    FROM landed_files
)
SELECT
    file_name,
    coalesce(array_to_string(list_sort(missing), ','), '') AS missing_columns,
    coalesce(array_to_string(list_sort(list_distinct(extra)), ','), '') AS extra_columns,
    coalesce(array_to_string(list_sort(list_distinct(colliding)), ','), '') AS colliding_columns,
    accepted,
    (
        SELECT count(*)
        FROM raw_csv_lines AS l
        WHERE l.file_name = checked.file_name AND line_no > header_line_no AND line_text <> ''
    ) AS n_lines
FROM checked
