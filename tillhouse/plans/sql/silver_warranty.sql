SELECT *
FROM filled_warranty
WHERE sale_id IN (SELECT sale_id FROM silver_sales)
