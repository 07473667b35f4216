SELECT
    category_id,
    coalesce(sale_date + wait <= DATE '2024-12-31', false) AS failed,
    if(failed, wait, DATE '2024-12-31' - sale_date)::INTEGER AS age_days
FROM sale_waits
WHERE quantity > 0 AND sale_date < DATE '2024-12-31'
