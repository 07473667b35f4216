SELECT s.*, p.category_id, s.quantity * p.price::DECIMAL(28, 2) AS revenue
FROM silver_sales AS s
JOIN clean_products AS p USING (product_id)
