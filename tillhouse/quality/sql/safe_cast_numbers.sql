WITH spellings AS (
    SELECT 'quantity' AS source_column, quantity AS raw_value, count(*) AS n_rows FROM raw_sales GROUP BY ALL
    UNION ALL
    SELECT 'price', price, count(*) FROM raw_products GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN regexp_full_match(raw_value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(raw_value AS DOUBLE))
            THEN try_cast(raw_value AS DOUBLE)
    END AS as_double,
    try_cast(trunc(as_double) AS INTEGER) AS as_int
FROM spellings
