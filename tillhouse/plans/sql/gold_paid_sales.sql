WITH promotions AS (
    SELECT
        promotion_id,
        start_date,
        end_date,
        [lower(trim(id, ' ')) FOR id IN store_ids] AS stores,
        [lower(trim(id, ' ')) FOR id IN product_ids] AS products
    FROM raw_promotions
),
offered AS (
    SELECT sale_id, product_id, store_id, promotion_id, stores
    FROM silver_sales
    JOIN promotions ON products IS NULL AND sale_date BETWEEN start_date AND end_date
    UNION ALL
    SELECT sale_id, product_id, store_id, promotion_id, stores
    FROM silver_sales
    JOIN (SELECT * EXCLUDE (products), unnest(products) AS product_id FROM promotions) USING (product_id)
    WHERE sale_date BETWEEN start_date AND end_date
),
covered AS (
    SELECT sale_id, product_id, min(promotion_id) AS promotion_id
    FROM offered
    WHERE stores IS NULL OR list_contains(stores, store_id)
    GROUP BY ALL
)
SELECT
    sale_id,
    product_id,
    sale_date,
    store_id,
    quantity,
    revenue::DOUBLE AS total_revenue,
    paid_price::DOUBLE AS paid_price,
    paid_price_missing_flag,
    paid_revenue::DOUBLE AS paid_revenue,
    (revenue - paid_lines.paid_revenue)::DOUBLE AS discount,
    promotion_id
FROM paid_lines
LEFT JOIN covered USING (sale_id, product_id)
