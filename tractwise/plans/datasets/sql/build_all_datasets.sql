-- uses: income_atlas, population_census, house_price_index, rental_price_index, consumer_price_index, register_harmonise
SELECT 'income_atlas' AS dataset, count(*) AS result_rows, min(year) AS first_year, max(year) AS last_year,
    true AS reused
FROM income_atlas
UNION ALL SELECT 'population_census', count(*), min(year), max(year), true FROM population_census
UNION ALL SELECT 'house_price_index', count(*), min(year), max(year), true FROM house_price_index
UNION ALL SELECT 'rental_price_index', count(*), min(year), max(year), false FROM rental_price_index
UNION ALL SELECT 'consumer_price_index', count(*), min(year), max(year), false FROM consumer_price_index
UNION ALL SELECT 'register_harmonise', count(*), min(year), max(year), false
FROM (SELECT CAST(year(date_start) AS INTEGER) AS year FROM register_harmonise)
