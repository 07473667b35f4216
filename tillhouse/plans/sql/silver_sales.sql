SELECT *
FROM filled_sales
WHERE product_id IN (SELECT product_id FROM clean_products)
    AND store_id IN (SELECT store_id FROM silver_stores)
