SELECT category_id, min(category_name) AS category_name
FROM typed_category
WHERE category_id IS NOT NULL
GROUP BY category_id
