SELECT
    *,
    CASE
        WHEN sale_id IS NULL OR store_id IS NULL OR product_id IS NULL THEN 'null_key'
        WHEN row_number() OVER same_key > 1 THEN 'repeated_key'
        WHEN product_id NOT IN (SELECT product_id FROM silver_products) THEN 'orphan_product'
        WHEN store_id NOT IN (SELECT store_id FROM silver_stores) THEN 'orphan_store'
    END AS reason
FROM standardize_sales
WINDOW same_key AS (
    PARTITION BY sale_id, product_id, store_id IS NULL
    ORDER BY sale_date NULLS LAST, store_id, quantity NULLS LAST
)
QUALIFY reason IS NOT NULL
