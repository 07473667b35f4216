WITH counted(table_name, rows_in, usable, keys, rows_out) AS (
    SELECT 'category', count(*), count(category_id), count(DISTINCT category_id),
        (SELECT count(*) FROM silver_category)
    FROM typed_category
    UNION ALL
    SELECT 'products', count(*), count(product_id), count(DISTINCT product_id),
        (SELECT count(*) FROM silver_products)
    FROM typed_products
    UNION ALL
    SELECT 'stores', count(*), count(store_id), count(DISTINCT store_id),
        (SELECT count(*) FROM silver_stores)
    FROM typed_stores
    UNION ALL
    SELECT 'sales', count(*), count(sale_id || store_id || product_id),
        (SELECT count(*) FROM filled_sales), (SELECT count(*) FROM silver_sales)
    FROM typed_sales
    UNION ALL
    SELECT 'warranty', count(*), count(claim_id || sale_id),
        (SELECT count(*) FROM filled_warranty), (SELECT count(*) FROM silver_warranty)
    FROM typed_warranty
)
SELECT
    table_name,
    rows_in,
    rows_in - usable AS null_key,
    usable - keys AS repeated_key,
    keys - rows_out AS orphaned,
    rows_out
FROM counted
