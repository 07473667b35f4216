SELECT
    product_id,
    sale_date,
    sum(revenue)::DOUBLE AS daily_revenue,
    (sum(sum(revenue)) OVER this_week)::DOUBLE AS rolling_7_day_revenue,
    (sum(sum(quantity)) OVER this_week)::BIGINT AS rolling_7_day_units,
    coalesce(sum(sum(revenue)) OVER week_before, 0)::DOUBLE AS previous_7_day_revenue
FROM priced_lines
WHERE sale_date IS NOT NULL
GROUP BY product_id, sale_date
WINDOW
    this_week AS (PARTITION BY product_id ORDER BY sale_date RANGE INTERVAL 6 DAYS PRECEDING),
    week_before AS (
        PARTITION BY product_id ORDER BY sale_date
        RANGE BETWEEN INTERVAL 13 DAYS PRECEDING AND INTERVAL 7 DAYS PRECEDING
    )
