WITH followed AS (
    SELECT
        category_id,
        repair_status,
        EXISTS (
            SELECT 1
            FROM silver_warranty AS later
            WHERE later.sale_id = w.sale_id AND later.claim_date - w.claim_date BETWEEN 1 AND 90
        ) AS came_back
    FROM gold_warranty AS w
    JOIN silver_products USING (product_id)
    WHERE claim_date IS NOT NULL
)
SELECT
    category_id,
    repair_status,
    count(*) AS n_claims,
    count(*) FILTER (came_back) AS n_repeated,
    avg(came_back::INTEGER) AS repeat_rate
FROM followed
GROUP BY ALL
