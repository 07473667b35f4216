SELECT * REPLACE (price::DOUBLE AS price)
FROM clean_products
