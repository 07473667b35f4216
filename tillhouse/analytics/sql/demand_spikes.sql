WITH days AS (
    SELECT store_region, sale_date, sum(revenue) AS revenue
    FROM priced_lines
    JOIN located_stores USING (store_id)
    GROUP BY ALL
)
SELECT
    today.store_region,
    today.sale_date,
    today.revenue::DOUBLE AS daily_revenue,
    avg(earlier.revenue)::DOUBLE AS baseline,
    daily_revenue / baseline AS lift
FROM days AS today
JOIN days AS earlier
    ON today.store_region IS NOT DISTINCT FROM earlier.store_region
    AND earlier.sale_date BETWEEN today.sale_date - 7 AND today.sale_date - 1
GROUP BY today.store_region, today.sale_date, today.revenue
HAVING sum(earlier.revenue) > 0 AND today.revenue * count(*) > 2 * sum(earlier.revenue)
