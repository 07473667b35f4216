SELECT *
FROM priced_lines
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY sale_date NULLS LAST, product_id) = 1
