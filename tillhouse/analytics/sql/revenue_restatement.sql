WITH restated AS (
    SELECT lines.*, version_no, coalesce(quantity * price::DECIMAL(28, 2), revenue) AS amount
    FROM priced_lines AS lines
    LEFT JOIN product_price_history AS history
        ON history.product_id = lines.product_id
        AND sale_date >= valid_from AND sale_date < coalesce(valid_to, 'infinity')
)
SELECT
    category_id,
    date_trunc('month', sale_date)::DATE AS month_start,
    count(*) AS n_lines,
    count(version_no) AS n_matched,
    coalesce(sum(revenue), 0)::DOUBLE AS snapshot_revenue,
    coalesce(sum(amount), 0)::DOUBLE AS restated_revenue,
    (coalesce(sum(amount), 0) - coalesce(sum(revenue), 0))::DOUBLE AS difference
FROM restated
GROUP BY ALL
