WITH years AS (
    SELECT
        category_id,
        product_id,
        year(sale_date) AS sale_year,
        sum(quantity) AS units,
        sum(revenue) AS amount
    FROM priced_lines
    WHERE sale_date IS NOT NULL
    GROUP BY ALL
),
totals AS (
    SELECT
        category_id,
        sale_year,
        coalesce(sum(earlier.amount), 0) AS amount_before,
        coalesce(sum(this.amount), 0) AS amount_now,
        coalesce(sum(this.amount) FILTER (earlier.units IS NULL), 0) AS gained,
        coalesce(sum(earlier.amount) FILTER (this.units IS NULL), 0) AS lost,
        sum(this.units - earlier.units) AS more_units,
        sum(earlier.units) FILTER (this.units IS NOT NULL) AS units_before
    FROM years AS this
    FULL JOIN (SELECT * REPLACE (sale_year + 1 AS sale_year) FROM years) AS earlier
        USING (category_id, product_id, sale_year)
    GROUP BY category_id, sale_year
    HAVING sale_year > (SELECT min(sale_year) FROM years) AND sale_year <= (SELECT max(sale_year) FROM years)
)
SELECT
    category_id,
    sale_year::INTEGER AS sale_year,
    amount_before::DOUBLE AS prev_year_revenue,
    gained::DOUBLE AS new_products,
    (-lost)::DOUBLE AS dropped_products,
    coalesce(more_units * ((amount_before - lost)::DOUBLE / nullif(units_before, 0)), 0) AS volume_effect,
    (amount_now - amount_before - gained + lost)::DOUBLE - volume_effect AS mix_effect,
    amount_now::DOUBLE AS revenue
FROM totals
