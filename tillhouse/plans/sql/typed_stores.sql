SELECT
    lower(trim(store_id, ' ')) AS store_id,
    lower(trim(store_name, ' ')) AS store_name,
    lower(trim(city, ' ')) AS city,
    lower(trim(country, ' ')) AS country
FROM raw_stores
