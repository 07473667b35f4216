SELECT
    lower(trim(category_id, ' ')) AS category_id,
    lower(trim(category_name, ' ')) AS category_name
FROM raw_category
