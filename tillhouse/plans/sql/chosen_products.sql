SELECT *
FROM typed_products
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY product_name NULLS LAST, category_id NULLS LAST, launch_date NULLS LAST, price NULLS LAST
) = 1
