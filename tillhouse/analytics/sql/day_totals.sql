SELECT sale_date, count(*) AS n_lines, sum(revenue) AS revenue
FROM priced_lines
WHERE sale_date IS NOT NULL
GROUP BY sale_date
