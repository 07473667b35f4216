WITH store_days AS (
    SELECT store_id, sale_date, count(DISTINCT sale_id) AS n
    FROM silver_sales
    WHERE sale_date IS NOT NULL
    GROUP BY ALL
),
chain_days AS (
    SELECT sale_date, sum(n) AS n FROM store_days GROUP BY ALL
),
lives AS (
    SELECT store_id, sum(n) AS own_sales, min(sale_date) AS opened, max(sale_date) AS closed
    FROM store_days
    GROUP BY ALL
),
shares AS (
    SELECT store_id, own_sales::DOUBLE / sum(n)::DOUBLE AS usual_share
    FROM lives
    JOIN chain_days ON sale_date BETWEEN opened AND closed
    GROUP BY store_id, own_sales
),
gaps AS (
    SELECT
        store_id,
        sale_date + 1 AS gap_start,
        lead(sale_date) OVER (PARTITION BY store_id ORDER BY sale_date) AS next_seen,
        coalesce(next_seen - 1, max(sale_date) OVER ()) AS gap_end
    FROM store_days
)
SELECT
    store_id,
    gap_start,
    gap_end,
    (gap_end - gap_start + 1)::INTEGER AS n_days,
    usual_share * sum(n)::DOUBLE AS expected_sales,
    next_seen IS NULL AS ongoing
FROM gaps
JOIN shares USING (store_id)
JOIN chain_days ON sale_date BETWEEN gap_start AND gap_end
GROUP BY store_id, gap_start, gap_end, next_seen, usual_share
HAVING expected_sales >= 7
