-- uses: district_rents, house_price_lines
SELECT year, municipality_code, district_code, rental_index, house_price_index
FROM district_rents
LEFT JOIN (
    SELECT year, min(value) AS house_price_index FROM house_price_lines
    WHERE community IS NULL AND index_type = 'General' AND indices_and_rates = 'Index' AND quarter = 4 GROUP BY year
) USING (year)
