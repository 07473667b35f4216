WITH quotes AS (
    SELECT product_id, delivered_on AS valid_from, price
    FROM listed_products
    JOIN file_dates USING (file_name)
    WHERE price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, delivered_on ORDER BY file_name DESC, line_no) = 1
),
changes AS (
    SELECT *
    FROM quotes
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY valid_from)
)
SELECT
    product_id,
    (row_number() OVER in_order)::INTEGER AS version_no,
    price,
    lag(price) OVER in_order AS previous_price,
    valid_from,
    lead(valid_from) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY product_id ORDER BY valid_from)
