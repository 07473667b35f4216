SELECT
    lower(trim(product_id, ' ')) AS product_id,
    lower(trim(product_name, ' ')) AS product_name,
    lower(trim(category_id, ' ')) AS category_id,
    CASE
        WHEN regexp_full_match(launch_date, '\d{4}-\d\d-\d\d') AND launch_date NOT LIKE '0000%'
            THEN try_strptime(launch_date, '%Y-%m-%d')
        WHEN regexp_full_match(launch_date, '\d\d-\d\d-\d{4}') AND launch_date NOT LIKE '%0000'
            THEN try_strptime(launch_date, '%d-%m-%Y')
    END::DATE AS launch_date,
    CASE
        WHEN regexp_full_match(digits, '-?(\d+\.?\d*|\.\d+)') THEN try_cast(digits AS DECIMAL(12, 2))
    END::DOUBLE AS price,
    file_name,
    line_no
FROM (SELECT *, regexp_replace(price, '[^0-9.-]', '', 'g') AS digits FROM landed_products) AS raw
WHERE raw.product_id IS NOT NULL
