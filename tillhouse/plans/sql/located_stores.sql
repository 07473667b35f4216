SELECT
    *,
    CASE
        WHEN country IN ('australia', 'china', 'japan', 'singapore', 'south korea', 'taiwan', 'thailand')
            THEN 'APAC'
        WHEN country IN ('austria', 'france', 'germany', 'italy', 'netherlands', 'spain', 'united kingdom')
            THEN 'EU'
        WHEN country = 'uae' THEN 'ME'
        WHEN country IN ('canada', 'mexico', 'united states') THEN 'NA'
        WHEN country = 'colombia' THEN 'SA'
        WHEN country = 'unknown' THEN 'UNKNOWN'
    END AS store_region
FROM silver_stores
