WITH RECURSIVE purchases AS (SELECT sale_id, product_id FROM silver_sales WHERE quantity > 0),
holders AS (
    SELECT sale_id, [product_id] AS bundle FROM purchases
    UNION ALL
    SELECT holders.sale_id, list_append(bundle, product_id)
    FROM holders
    JOIN purchases ON holders.sale_id = purchases.sale_id AND product_id > bundle[-1]
    QUALIFY count(*) OVER (PARTITION BY bundle, product_id) >= 20
)
SELECT
    bundle,
    len(bundle)::INTEGER AS bundle_size,
    count(*) AS n_baskets,
    count(*) / (SELECT count(DISTINCT sale_id) FROM purchases) AS support
FROM holders
WHERE len(bundle) >= 2
GROUP BY bundle
