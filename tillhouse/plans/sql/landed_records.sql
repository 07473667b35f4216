WITH pieces AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),') AS found
    FROM raw_csv_lines
    JOIN landed_files USING (file_name)
    WHERE accepted AND line_no > header_line_no AND line_text <> ''
)
SELECT
    file_name,
    line_no,
    line_text,
    feed,
    names,
    CASE WHEN array_to_string(found, '') = line_text || ',' AND len(found) = len(names) THEN
        [nullif(if(f[1] = '"', replace(f[2:-3], '""', '"'), f[:-2]), '') FOR f IN found]
    END AS fields
FROM pieces
