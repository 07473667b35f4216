WITH feed_columns AS (
    SELECT feed, column_name, list_contains(expected, column_name) AS declared, count(*) AS n_files
    FROM (SELECT feed, expected, unnest(names) AS column_name FROM landed_files WHERE accepted)
    GROUP BY ALL
)
SELECT
    feed_columns.*,
    count(fields) AS n_rows,
    count(fields[list_position(names, column_name)]) AS n_filled
FROM feed_columns
LEFT JOIN landed_records USING (feed)
GROUP BY ALL
