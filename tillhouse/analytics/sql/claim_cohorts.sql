SELECT
    date_trunc('month', sale_date)::DATE AS cohort_month,
    count(*) AS n_sales,
    count(*) FILTER (wait <= 89) AS claimed_early,
    count(*) FILTER (wait <= 365) AS claimed_in_1_year,
    count(*) FILTER (wait <= 730) AS claimed_in_2_years,
    count(wait) AS claimed_ever,
    count(wait) / count(*) AS claim_rate
FROM sale_waits
WHERE sale_date IS NOT NULL AND quantity > 0
GROUP BY ALL
