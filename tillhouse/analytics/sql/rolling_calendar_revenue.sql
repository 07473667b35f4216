SELECT
    sale_date,
    revenue::DOUBLE AS daily_revenue,
    (sum(revenue) OVER seven_days)::DOUBLE AS rolling_7_day_revenue,
    (count(*) OVER seven_days)::INTEGER AS days_with_sales,
    rolling_7_day_revenue / 7 AS rolling_7_day_avg
FROM day_totals
WINDOW seven_days AS (ORDER BY sale_date RANGE INTERVAL 6 DAYS PRECEDING)
