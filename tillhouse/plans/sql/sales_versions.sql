WITH versions AS (
    SELECT 0 AS version_no, NULL::BIGINT AS batch_no
    UNION ALL
    SELECT (row_number() OVER (ORDER BY batch_no))::INTEGER, batch_no
    FROM (SELECT DISTINCT batch_no FROM raw_sales_updates)
),
lifetimes AS (
    SELECT
        version_no AS since,
        lead(version_no) OVER line AS replaced_in,
        {'d': sale_date, 's': store_id, 'q': quantity, 'f': quantity_missing_flag} AS content,
        lag(content) OVER line AS previous,
        quantity * price::DECIMAL(28, 2) AS amount
    FROM line_versions AS l
    JOIN versions AS v ON l.batch_no IS NOT DISTINCT FROM v.batch_no
    JOIN clean_products USING (product_id)
    WINDOW line AS (PARTITION BY sale_id, product_id ORDER BY version_no)
)
SELECT
    version_no,
    batch_no,
    count(*) FILTER (since = version_no AND since > 0 AND previous IS NULL) AS n_inserted,
    count(previous) FILTER (since = version_no AND previous IS DISTINCT FROM content) AS n_changed,
    count(previous) FILTER (since = version_no AND previous IS NOT DISTINCT FROM content) AS n_unchanged,
    count(since) AS n_rows,
    coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM versions
LEFT JOIN lifetimes ON since <= version_no AND version_no < coalesce(replaced_in, 2147483647)
GROUP BY ALL
