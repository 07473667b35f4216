SELECT
    store_id,
    count(*) AS n_lines,
    count(promotion_id) AS n_promoted,
    count(*) FILTER (promotion_id IS NULL AND discount > 0) AS n_marked_down,
    sum(total_revenue) AS list_revenue,
    coalesce(sum(discount) FILTER (promotion_id IS NOT NULL), 0) AS promotion_discount,
    coalesce(sum(discount) FILTER (promotion_id IS NULL AND discount > 0), 0) AS markdown_discount,
    n_marked_down / nullif(n_lines - n_promoted, 0) AS markdown_rate
FROM gold_paid_sales
WHERE sale_date IS NOT NULL AND paid_price_missing_flag = 0 AND quantity > 0 AND total_revenue > 0
GROUP BY store_id
