SELECT *, count(*) OVER (PARTITION BY product_id) AS occurrences
FROM listed_products
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY file_name, line_no) = 1
