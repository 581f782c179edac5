-- uses: rent_lines
SELECT municipality_code, district_code, year, min(value) AS rental_index FROM rent_lines GROUP BY ALL
