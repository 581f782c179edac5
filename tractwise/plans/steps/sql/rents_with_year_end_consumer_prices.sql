-- uses: district_rents, price_lines
SELECT year, municipality_code, district_code, rental_index, consumer_price_index
FROM district_rents
LEFT JOIN (
    SELECT year, min(value) AS consumer_price_index FROM price_lines
    WHERE clases = 'Índice general' AND tipo_de_dato = 'Índice' AND month = 12 GROUP BY year
) USING (year)
