SELECT
    file_name,
    line_no,
    fields[list_position(names, 'sale_id')] AS sale_id,
    fields[list_position(names, 'sale_date')] AS sale_date,
    fields[list_position(names, 'store_id')] AS store_id,
    fields[list_position(names, 'product_id')] AS product_id,
    fields[list_position(names, 'quantity')] AS quantity,
    CASE WHEN fields IS NULL THEN line_text END AS corrupt_record
FROM landed_records
WHERE feed = 'sales'
