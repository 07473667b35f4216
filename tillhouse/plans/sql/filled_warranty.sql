SELECT
    claim_id,
    claim_date,
    sale_id,
    coalesce(w.repair_status, 'unknown') AS repair_status,
    (claim_date IS NULL)::INTEGER AS missing_claim_date_flag
FROM typed_warranty AS w
WHERE claim_id IS NOT NULL AND sale_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY claim_id ORDER BY claim_date NULLS LAST, sale_id, w.repair_status NULLS LAST
) = 1
