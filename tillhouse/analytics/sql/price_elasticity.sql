WITH days AS (
    SELECT
        category_id,
        (year(sale_date), month(sale_date), dayofweek(sale_date)) AS peers,
        ln(sum(paid_revenue)::DOUBLE / sum(revenue)::DOUBLE) AS x,
        ln(sum(quantity)) AS y
    FROM paid_lines
    WHERE sale_date IS NOT NULL AND paid_price_missing_flag = 0 AND quantity > 0 AND revenue > 0 AND paid_revenue > 0
    GROUP BY category_id, sale_date
),
centred AS (
    SELECT category_id, peers, x - avg(x) OVER alike AS dx, y - avg(y) OVER alike AS dy
    FROM days
    WINDOW alike AS (PARTITION BY category_id, peers)
),
slopes AS (
    SELECT
        category_id,
        count(*) - count(DISTINCT peers) - 1 AS freedom,
        CASE WHEN freedom > 0 AND sum(dx * dx) >= 0.0001 THEN regr_slope(dy, dx) END AS elasticity
    FROM centred
    GROUP BY category_id
)
SELECT
    category_id,
    count(*) AS n_days,
    elasticity,
    sqrt(sum((dy - elasticity * dx) ^ 2) / freedom / sum(dx * dx)) AS std_error,
    0.95 ^ (1 + elasticity) - 1 AS revenue_change
FROM centred
JOIN slopes USING (category_id)
GROUP BY category_id, elasticity, freedom
