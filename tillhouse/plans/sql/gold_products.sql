SELECT
    *,
    CASE WHEN price > 1500 THEN 'premium' WHEN price > 500 THEN 'midrange' WHEN price > 0 THEN 'budget' END
        AS price_bucket,
    (2024 - year(launch_date))::INTEGER AS product_age_yrs
FROM silver_products
