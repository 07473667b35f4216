WITH months AS (
    SELECT category_id, date_trunc('month', sale_date)::DATE AS month_start, sum(revenue)::DOUBLE AS revenue
    FROM priced_lines
    WHERE sale_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    this.*,
    m.revenue AS prev_month_revenue,
    y.revenue AS prev_year_revenue,
    CASE WHEN m.revenue > 0 THEN (this.revenue - m.revenue) / m.revenue END AS month_growth,
    CASE WHEN y.revenue > 0 THEN (this.revenue - y.revenue) / y.revenue END AS year_growth
FROM months AS this
LEFT JOIN months AS m
    ON m.category_id = this.category_id AND m.month_start = this.month_start - INTERVAL 1 MONTH
LEFT JOIN months AS y
    ON y.category_id = this.category_id AND y.month_start = this.month_start - INTERVAL 1 YEAR
