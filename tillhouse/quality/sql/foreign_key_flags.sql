SELECT
    * EXCLUDE (raw_date),
    CASE
        WHEN sale_id IS NULL THEN 'missing'
        WHEN sale_id IN (SELECT sale_id FROM silver_sales) THEN 'valid'
        WHEN sale_id IN (SELECT sale_id FROM standardize_sales) THEN 'dropped'
        ELSE 'unknown'
    END AS sale_status
FROM typed_warranty
