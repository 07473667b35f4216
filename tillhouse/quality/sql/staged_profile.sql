WITH declared(table_name, names) AS (
    VALUES
        ('category', ['category_id', 'category_name']),
        ('products', ['product_id', 'product_name', 'category_id', 'launch_date', 'price']),
        ('stores', ['store_id', 'store_name', 'city', 'country']),
        ('sales', ['sale_id', 'sale_date', 'store_id', 'product_id', 'quantity']),
        ('warranty', ['claim_id', 'claim_date', 'sale_id', 'repair_status'])
),
checks(table_name, check_name, column_name) AS (
    SELECT table_name, unnest(['rows', 'duplicate_rows']), '*' FROM declared
    UNION ALL
    SELECT table_name, 'duplicate_pks', names[1] FROM declared
    UNION ALL
    SELECT table_name, 'nulls', unnest(names) FROM declared
    UNION ALL
    SELECT table_name, 'invalid_fk', unnest([name FOR name IN names[2:] IF ends_with(name, '_id')])
    FROM declared
),
counts AS (
    SELECT unnest(['before', 'after']) AS stage, *, 0 AS n
    FROM checks
    UNION ALL
    SELECT stage, table_name, 'rows', '*', count(*)
    FROM staged_rows
    GROUP BY ALL
    UNION ALL
    SELECT stage, table_name, 'duplicate_rows', '*', count(*) - count(DISTINCT cells)
    FROM staged_rows
    GROUP BY ALL
    UNION ALL
    SELECT stage, table_name, 'duplicate_pks', names[1], count(*) - count(DISTINCT cells[1:1])
    FROM staged_rows
    GROUP BY ALL
    UNION ALL
    SELECT stage, table_name, 'nulls', column_name, count(*) - count(cell)
    FROM staged_cells
    GROUP BY ALL
    UNION ALL
    SELECT stage, table_name, 'invalid_fk', column_name, count(*) FILTER (is_orphan)
    FROM staged_references
    GROUP BY ALL
)
SELECT stage, table_name, check_name, column_name, sum(n)::BIGINT AS n
FROM counts
GROUP BY ALL
