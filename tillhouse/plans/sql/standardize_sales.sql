SELECT sale_id, sale_date, store_id, product_id, quantity
FROM typed_sales
