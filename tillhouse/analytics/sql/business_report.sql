WITH answers(question, subject, metrics, metric_values) AS (
    SELECT
        'category_revenue',
        category_id,
        ['total_revenue', 'avg_txn_revenue', 'revenue_volatility'],
        [total_revenue, avg_txn_revenue, revenue_volatility]
    FROM category_revenue
    UNION ALL
    SELECT
        'store_vs_region',
        store_id,
        ['total_store_revenue', 'rank_by_region', 'revenue_vs_region_avg'],
        [total_store_revenue, rank_by_region, revenue_vs_region_avg]
    FROM store_vs_region
    UNION ALL
    SELECT
        'product_age_performance',
        coalesce(product_age_yrs::VARCHAR, 'unknown'),
        ['total_revenue', 'units_sold', 'num_products'],
        [total_revenue, units_sold, num_products]
    FROM product_age_performance
    UNION ALL
    SELECT
        'early_failure_risk',
        product_id,
        ['units_sold', 'early_failures', 'avg_days_to_claim', 'early_failure_rate'],
        [units_sold, early_failures, avg_days_to_claim, early_failure_rate]
    FROM early_failure_risk
    UNION ALL
    SELECT
        'daily_revenue_trend',
        sale_date::VARCHAR,
        ['daily_revenue', 'rolling_7_day_revenue'],
        [daily_revenue, rolling_7_day_revenue]
    FROM daily_revenue_trend
)
SELECT question, subject, unnest(metrics) AS metric, unnest(metric_values) AS metric_value
FROM answers
