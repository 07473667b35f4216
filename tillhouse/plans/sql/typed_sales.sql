SELECT
    lower(trim(sale_id, ' ')) AS sale_id,
    CASE
        WHEN regexp_full_match(sale_date, '\d{4}-\d\d-\d\d') AND sale_date NOT LIKE '0000%'
            THEN try_strptime(sale_date, '%Y-%m-%d')
        WHEN regexp_full_match(sale_date, '\d\d-\d\d-\d{4}') AND sale_date NOT LIKE '%0000'
            THEN try_strptime(sale_date, '%d-%m-%Y')
    END::DATE AS sale_date,
    lower(trim(store_id, ' ')) AS store_id,
    lower(trim(product_id, ' ')) AS product_id,
    CASE
        WHEN regexp_full_match(digits, '-?\.\d+') THEN 0
        WHEN regexp_full_match(digits, '-?\d+\.?\d*')
            THEN try_cast(split_part(digits, '.', 1) AS INTEGER)
    END AS quantity,
    raw.sale_date AS raw_date,
    raw.quantity AS raw_number
FROM (SELECT *, regexp_replace(quantity, '[^0-9.-]', '', 'g') AS digits FROM raw_sales) AS raw
