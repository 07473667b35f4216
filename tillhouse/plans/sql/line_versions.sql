WITH chosen AS (
    SELECT *
    FROM typed_updates
    WHERE sale_id IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY batch_no, sale_id, product_id
        ORDER BY sale_date NULLS LAST, store_id, quantity NULLS LAST
    ) = 1
)
SELECT *, NULL::BIGINT AS batch_no FROM silver_sales
UNION ALL
SELECT
    sale_id, sale_date, store_id, product_id, coalesce(quantity, 0),
    (quantity IS NULL)::INTEGER, (sale_date IS NULL)::INTEGER, batch_no
FROM chosen
WHERE product_id IN (SELECT product_id FROM clean_products)
    AND store_id IN (SELECT store_id FROM silver_stores)
