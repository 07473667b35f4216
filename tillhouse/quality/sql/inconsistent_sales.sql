SELECT
    sale_id,
    count(*) AS n_lines,
    count(DISTINCT (sale_date, store_id)) AS n_versions,
    concat_ws(
        ',',
        CASE WHEN count(DISTINCT coalesce(sale_date::VARCHAR, '')) > 1 THEN 'sale_date' END,
        CASE WHEN count(DISTINCT store_id) > 1 THEN 'store_id' END
    ) AS differing_columns
FROM silver_sales
GROUP BY sale_id
HAVING n_versions > 1
