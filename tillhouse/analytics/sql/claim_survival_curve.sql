SELECT *, product(1 - failures / at_risk) OVER (PARTITION BY category_id ORDER BY age_days) AS survival
FROM (
    SELECT
        category_id,
        age_days,
        (sum(count(*)) OVER (PARTITION BY category_id ORDER BY age_days DESC))::BIGINT AS at_risk,
        count(*) FILTER (failed) AS failures
    FROM observed_purchases
    GROUP BY category_id, age_days
)
WHERE failures > 0
