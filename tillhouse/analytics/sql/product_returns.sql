SELECT
    product_id,
    coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS gross_units,
    coalesce(-sum(quantity) FILTER (quantity < 0), 0)::BIGINT AS returned_units,
    coalesce(sum(revenue) FILTER (quantity > 0), 0)::DOUBLE AS gross_revenue,
    coalesce(-sum(revenue) FILTER (quantity < 0), 0)::DOUBLE AS returned_revenue,
    coalesce(sum(revenue), 0)::DOUBLE AS net_revenue,
    returned_units / nullif(gross_units, 0) AS return_rate
FROM priced_lines
GROUP BY product_id
