SELECT * EXCLUDE (batch_no), batch_no AS last_batch
FROM line_versions
QUALIFY row_number() OVER (PARTITION BY sale_id, product_id ORDER BY batch_no DESC NULLS LAST) = 1
