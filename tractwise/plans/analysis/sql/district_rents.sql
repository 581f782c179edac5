-- uses: rent_lines
SELECT municipality_code, district_code, year, CAST(sum(exact) AS DOUBLE) / count(exact) AS rental_index
FROM rent_lines
GROUP BY ALL
