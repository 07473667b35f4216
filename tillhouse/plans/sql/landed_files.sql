WITH files AS (
    SELECT
        file_name,
        split_part(file_name, '_', 1) AS feed,
        min(line_no) AS header_line_no,
        string_split(lower(arg_min(line_text, line_no)), ',') AS names,
        CASE
            WHEN starts_with(file_name, 'sales_')
                THEN ['sale_id', 'sale_date', 'store_id', 'product_id', 'quantity']
            WHEN starts_with(file_name, 'products_')
                THEN ['product_id', 'product_name', 'category_id', 'launch_date', 'price']
        END AS expected
    FROM raw_csv_lines
    GROUP BY file_name
)
SELECT *, list_has_all(names, expected) AND list_unique(names) = len(names) AS accepted
FROM files
WHERE expected IS NOT NULL
