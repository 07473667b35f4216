SELECT
    file_name,
    line_no,
    fields[list_position(names, 'product_id')] AS product_id,
    fields[list_position(names, 'product_name')] AS product_name,
    fields[list_position(names, 'category_id')] AS category_id,
    fields[list_position(names, 'launch_date')] AS launch_date,
    fields[list_position(names, 'price')] AS price
FROM landed_records
WHERE feed = 'products'
