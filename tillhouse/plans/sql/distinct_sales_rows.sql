SELECT *, count(*) AS copies
FROM standardize_sales
GROUP BY ALL
