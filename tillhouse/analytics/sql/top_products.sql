SELECT
    (row_number() OVER (ORDER BY v.revenue DESC NULLS LAST, product_id))::INTEGER AS place,
    product_id,
    product_name,
    category_name,
    v.revenue::DOUBLE AS revenue,
    units_sold AS units,
    n_stores
FROM product_volumes AS v
JOIN silver_products USING (product_id)
JOIN silver_category USING (category_id)
QUALIFY place <= 20
ORDER BY place
