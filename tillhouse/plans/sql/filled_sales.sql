SELECT
    sale_id,
    sale_date,
    store_id,
    product_id,
    coalesce(s.quantity, 0) AS quantity,
    (s.quantity IS NULL)::INTEGER AS quantity_missing_flag,
    (sale_date IS NULL)::INTEGER AS sale_date_missing_flag
FROM standardize_sales AS s
WHERE sale_id IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sale_id, product_id ORDER BY sale_date NULLS LAST, store_id, s.quantity NULLS LAST
) = 1
