SELECT
    stage,
    'category' AS table_name,
    ['category_id', 'category_name'] AS names,
    [category_id, category_name] AS cells
FROM (
    SELECT 'before' AS stage, * FROM typed_category
    UNION ALL BY NAME
    SELECT 'after' AS stage, * FROM silver_category
)
UNION ALL
SELECT
    stage,
    'products',
    ['product_id', 'product_name', 'category_id', 'launch_date', 'price'],
    [product_id, product_name, category_id, launch_date::VARCHAR, price::VARCHAR]
FROM (
    SELECT 'before' AS stage, * FROM typed_products
    UNION ALL BY NAME
    SELECT 'after' AS stage, * FROM clean_products
)
UNION ALL
SELECT
    stage,
    'stores',
    ['store_id', 'store_name', 'city', 'country'],
    [store_id, store_name, city, country]
FROM (
    SELECT 'before' AS stage, * FROM typed_stores
    UNION ALL BY NAME
    SELECT 'after' AS stage, * FROM silver_stores
)
UNION ALL
SELECT
    stage,
    'sales',
    ['sale_id', 'sale_date', 'store_id', 'product_id', 'quantity'],
    [sale_id, sale_date::VARCHAR, store_id, product_id, quantity::VARCHAR]
FROM (
    SELECT 'before' AS stage, * FROM typed_sales
    UNION ALL BY NAME
    SELECT 'after' AS stage, * FROM silver_sales
)
UNION ALL
SELECT
    stage,
    'warranty',
    ['claim_id', 'claim_date', 'sale_id', 'repair_status'],
    [claim_id, claim_date::VARCHAR, sale_id, repair_status]
FROM (
    SELECT 'before' AS stage, * FROM typed_warranty
    UNION ALL BY NAME
    SELECT 'after' AS stage, * FROM silver_warranty
)
