SELECT
    store_id,
    coalesce(store_name, 'unknown') AS store_name,
    city,
    coalesce(country, 'unknown') AS country
FROM (
    SELECT *
    FROM typed_stores
    WHERE store_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY store_id ORDER BY store_name NULLS LAST, city NULLS LAST, country NULLS LAST
    ) = 1
)
