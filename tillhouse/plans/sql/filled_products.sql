WITH middle AS (
    SELECT (round(median((price * 100)::BIGINT))::BIGINT * 0.01)::DECIMAL(12, 2) AS price
    FROM chosen_products
)
SELECT
    product_id,
    coalesce(product_name, 'unknown') AS product_name,
    category_id,
    launch_date,
    coalesce(price, (SELECT price FROM middle)) AS price,
    (launch_date IS NULL)::INTEGER AS missing_launch_date_flag
FROM chosen_products
