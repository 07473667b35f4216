SELECT
    'lineitem' AS table_name,
    unnest(['rows', 'duplicate_rows', 'duplicate_pks', 'null_pks']) AS check_name,
    '*' AS column_name,
    unnest([
        count(*),
        count(*) - count(DISTINCT lineitem),
        count(*) - count(DISTINCT [l_orderkey, l_linenumber]),
        count(*) FILTER (l_orderkey IS NULL OR l_linenumber IS NULL)
    ]) AS n
FROM lineitem
UNION ALL
SELECT 'lineitem', 'nulls', name, (SELECT count(*) FROM lineitem) - filled
FROM (SELECT count(COLUMNS(*)) FROM lineitem) UNPIVOT (filled FOR name IN (COLUMNS(*)))
UNION ALL
SELECT
    'orders',
    unnest(['rows', 'duplicate_rows', 'duplicate_pks', 'null_pks']),
    '*',
    unnest([
        count(*),
        count(*) - count(DISTINCT orders),
        count(*) - count(DISTINCT [o_orderkey]),
        count(*) FILTER (o_orderkey IS NULL)
    ])
FROM orders
UNION ALL
SELECT 'orders', 'nulls', name, (SELECT count(*) FROM orders) - filled
FROM (SELECT count(COLUMNS(*)) FROM orders) UNPIVOT (filled FOR name IN (COLUMNS(*)))
UNION ALL
SELECT
    'part',
    unnest(['rows', 'duplicate_rows', 'duplicate_pks', 'null_pks']),
    '*',
    unnest([
        count(*),
        count(*) - count(DISTINCT part),
        count(*) - count(DISTINCT [p_partkey]),
        count(*) FILTER (p_partkey IS NULL)
    ])
FROM part
UNION ALL
SELECT 'part', 'nulls', name, (SELECT count(*) FROM part) - filled
FROM (SELECT count(COLUMNS(*)) FROM part) UNPIVOT (filled FOR name IN (COLUMNS(*)))
UNION ALL
SELECT
    'supplier',
    unnest(['rows', 'duplicate_rows', 'duplicate_pks', 'null_pks']),
    '*',
    unnest([
        count(*),
        count(*) - count(DISTINCT supplier),
        count(*) - count(DISTINCT [s_suppkey]),
        count(*) FILTER (s_suppkey IS NULL)
    ])
FROM supplier
UNION ALL
SELECT 'supplier', 'nulls', name, (SELECT count(*) FROM supplier) - filled
FROM (SELECT count(COLUMNS(*)) FROM supplier) UNPIVOT (filled FOR name IN (COLUMNS(*)))
UNION ALL
SELECT 'lineitem', 'invalid_fk', 'l_orderkey', count(*)
FROM lineitem ANTI JOIN orders ON l_orderkey = o_orderkey
UNION ALL
SELECT 'lineitem', 'invalid_fk', 'l_partkey', count(*)
FROM lineitem ANTI JOIN part ON l_partkey = p_partkey
UNION ALL
SELECT 'lineitem', 'invalid_fk', 'l_suppkey', count(*)
FROM lineitem ANTI JOIN supplier ON l_suppkey = s_suppkey
