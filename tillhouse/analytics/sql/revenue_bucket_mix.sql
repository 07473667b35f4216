SELECT
    price_bucket,
    count(*) AS n_lines,
    count(*) FILTER (rev_bucket = 'high') AS n_high,
    count(*) FILTER (rev_bucket = 'medium') AS n_medium,
    count(*) FILTER (rev_bucket = 'low') AS n_low,
    count(*) FILTER (rev_bucket = 'negative') AS n_negative,
    count(*) FILTER (rev_bucket IS NULL) AS n_unbucketed,
    fsum(total_revenue) AS revenue,
    revenue / nullif(sum(revenue) OVER (), 0) AS revenue_share
FROM gold_sales
JOIN gold_products USING (product_id)
GROUP BY price_bucket
