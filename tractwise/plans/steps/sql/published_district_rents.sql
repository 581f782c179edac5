-- uses: rent_lines
SELECT province_code, municipality_code, district_code, year, value AS rental_index FROM rent_lines
