SELECT
    lower(trim(claim_id, ' ')) AS claim_id,
    CASE
        WHEN regexp_full_match(claim_date, '\d{4}-\d\d-\d\d') AND claim_date NOT LIKE '0000%'
            THEN try_strptime(claim_date, '%Y-%m-%d')
        WHEN regexp_full_match(claim_date, '\d\d-\d\d-\d{4}') AND claim_date NOT LIKE '%0000'
            THEN try_strptime(claim_date, '%d-%m-%Y')
    END::DATE AS claim_date,
    lower(trim(sale_id, ' ')) AS sale_id,
    lower(trim(repair_status, ' ')) AS repair_status,
    raw_warranty.claim_date AS raw_date
FROM raw_warranty
