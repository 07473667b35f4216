WITH months AS (
    SELECT store_id, date_trunc('month', sale_date)::DATE AS month_start, sum(revenue)::DOUBLE AS revenue
    FROM priced_lines
    WHERE sale_date IS NOT NULL
    GROUP BY ALL
),
spans AS (
    SELECT
        store_id,
        min(month_start) AS first_month,
        unnest(range(date_diff('month', min(month_start), max(month_start)) + 1)) AS x
    FROM months
    GROUP BY store_id
),
points AS (
    SELECT spans.*, coalesce(revenue, 0) AS y
    FROM spans
    LEFT JOIN months ON spans.store_id = months.store_id AND month_start = first_month + to_months(x)
)
SELECT
    store_id,
    first_month,
    count(*)::INTEGER AS n_months,
    regr_slope(y, x) AS slope,
    regr_intercept(y, x) AS intercept,
    CASE WHEN min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
FROM points
GROUP BY store_id, first_month
HAVING count(*) >= 3
