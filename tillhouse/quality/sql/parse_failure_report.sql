WITH judged(column_name, raw, parsed) AS (
    SELECT 'launch_date', raw_date, launch_date IS NOT NULL FROM typed_products
    UNION ALL SELECT 'price', raw_number, price IS NOT NULL FROM typed_products
    UNION ALL SELECT 'sale_date', raw_date, sale_date IS NOT NULL FROM typed_sales
    UNION ALL SELECT 'quantity', raw_number, quantity IS NOT NULL FROM typed_sales
    UNION ALL SELECT 'claim_date', raw_date, claim_date IS NOT NULL FROM typed_warranty
)
SELECT
    column_name,
    CASE
        WHEN raw IS NULL THEN 'missing'
        WHEN NOT parsed THEN 'failed'
        WHEN ends_with(column_name, 'date') THEN if(raw[3] = '-', 'day_first', 'year_first')
        ELSE if(regexp_full_match(raw, '[0-9.-]*'), 'plain', 'extracted')
    END AS outcome,
    count(*) AS n_rows,
    count(DISTINCT raw) AS n_distinct,
    min(raw) AS example
FROM judged
GROUP BY ALL
