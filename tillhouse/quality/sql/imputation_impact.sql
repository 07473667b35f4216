SELECT
    l.category_id,
    count(*) AS n_lines,
    coalesce(sum(l.revenue), 0)::DOUBLE AS revenue,
    count(*) FILTER (p.price IS NULL) AS lines_at_median_price,
    coalesce(sum(l.revenue) FILTER (p.price IS NULL), 0)::DOUBLE AS revenue_at_median_price,
    sum(quantity_missing_flag)::BIGINT AS lines_without_quantity,
    sum(sale_date_missing_flag)::BIGINT AS undated_lines,
    coalesce(sum(l.revenue) FILTER (sale_date IS NULL), 0)::DOUBLE AS undated_revenue,
    revenue_at_median_price / nullif(sum(l.revenue), 0)::DOUBLE AS guessed_share
FROM priced_lines AS l
JOIN chosen_products AS p USING (product_id)
GROUP BY l.category_id
