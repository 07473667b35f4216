WITH ranked AS (
    SELECT
        product_id,
        revenue AS amount,
        row_number() OVER best_first AS place,
        sum(revenue) OVER best_first AS so_far,
        sum(revenue) OVER () AS total
    FROM product_volumes
    WHERE revenue > 0
    WINDOW best_first AS (ORDER BY revenue DESC, product_id)
)
SELECT
    product_id,
    amount::DOUBLE AS revenue,
    place,
    so_far::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE
        WHEN (so_far - amount) * 100 < total * 80 THEN 'A'
        WHEN (so_far - amount) * 100 < total * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
