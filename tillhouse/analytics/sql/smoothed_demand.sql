SELECT
    *,
    list_reduce(
        list(daily_revenue) OVER (PARTITION BY store_id ORDER BY sale_date),
        lambda smoothed, today: 0.25 * today + 0.75 * smoothed
    ) AS smoothed_revenue
FROM (
    SELECT store_id, sale_date, sum(revenue)::DOUBLE AS daily_revenue
    FROM priced_lines
    WHERE sale_date IS NOT NULL
    GROUP BY ALL
)
