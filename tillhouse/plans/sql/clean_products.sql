SELECT *
FROM filled_products
WHERE category_id IN (SELECT category_id FROM silver_category)
