WITH charged AS (
    SELECT
        lower(trim(sale_id, ' ')) AS sale_id,
        lower(trim(product_id, ' ')) AS product_id,
        min(try_cast(digits AS DECIMAL(12, 2))) FILTER (regexp_full_match(digits, '-?(\d+\.?\d*|\.\d+)')) AS lowest
    FROM (SELECT *, regexp_replace(paid_price, '[^0-9.-]', '', 'g') AS digits FROM raw_sale_prices)
    GROUP BY 1, 2
)
SELECT
    lines.*,
    coalesce(lowest, price) AS paid_price,
    (lowest IS NULL)::INTEGER AS paid_price_missing_flag,
    quantity * paid_price::DECIMAL(28, 2) AS paid_revenue
FROM priced_lines AS lines
JOIN clean_products USING (product_id)
LEFT JOIN charged USING (sale_id, product_id)
