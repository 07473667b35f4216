WITH late AS (
    SELECT
        product_id,
        category_id,
        coalesce(price, (SELECT round(median((price * 100)::BIGINT)) / 100 FROM chosen_products))::DECIMAL(28, 2)
            AS price
    FROM csv_products_first_seen
    WHERE product_id NOT IN (SELECT product_id FROM clean_products)
        AND category_id IN (SELECT category_id FROM silver_category)
),
lines AS (
    SELECT sale_id, sale_date, product_id, coalesce(quantity, 0) * price AS revenue
    FROM sales_quarantine
    JOIN late USING (product_id)
    WHERE reason = 'orphan_product' AND store_id IN (SELECT store_id FROM silver_stores)
),
claims AS (
    SELECT product_id
    FROM filled_warranty
    JOIN lines USING (sale_id)
    WHERE claim_id NOT IN (SELECT claim_id FROM silver_warranty)
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY sale_date NULLS LAST, product_id) = 1
)
SELECT
    product_id,
    category_id,
    price::DOUBLE AS price,
    (SELECT count(*) FROM lines WHERE product_id = late.product_id) AS lines_recovered,
    coalesce((SELECT sum(revenue) FROM lines WHERE product_id = late.product_id), 0)::DOUBLE AS revenue_recovered,
    (SELECT count(*) FROM claims WHERE product_id = late.product_id) AS claims_recovered
FROM late
