WITH months AS (
    SELECT store_id, date_trunc('month', sale_date)::DATE AS month_start, sum(revenue) AS revenue
    FROM priced_lines
    WHERE sale_date IS NOT NULL
    GROUP BY ALL
),
full_months AS (
    SELECT * FROM months QUALIFY month_start > min(month_start) OVER (PARTITION BY store_id)
),
closures AS (
    SELECT store_id, nullif(max(month_start), (SELECT max(month_start) FROM months)) AS closing_month
    FROM months
    GROUP BY store_id
)
SELECT
    s.store_region,
    this.month_start,
    count(*) AS n_stores,
    sum(this.revenue)::DOUBLE AS revenue,
    count(earlier.revenue) AS comparable_stores,
    coalesce(sum(this.revenue) FILTER (earlier.revenue IS NOT NULL), 0)::DOUBLE AS comparable_revenue,
    coalesce(sum(earlier.revenue), 0)::DOUBLE AS prev_year_revenue,
    CASE WHEN prev_year_revenue > 0 THEN comparable_revenue / prev_year_revenue - 1 END AS growth
FROM months AS this
JOIN located_stores AS s ON s.store_id = this.store_id
JOIN closures ON closures.store_id = this.store_id
LEFT JOIN full_months AS earlier
    ON earlier.store_id = this.store_id AND earlier.month_start = this.month_start - INTERVAL 1 YEAR
    AND this.month_start IS DISTINCT FROM closing_month
GROUP BY s.store_region, this.month_start
