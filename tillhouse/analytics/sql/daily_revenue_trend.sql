SELECT
    sale_date,
    revenue::DOUBLE AS daily_revenue,
    (sum(revenue) OVER (ORDER BY sale_date ROWS 6 PRECEDING))::DOUBLE AS rolling_7_day_revenue
FROM day_totals
QUALIFY year(sale_date) = 2023
ORDER BY sale_date
