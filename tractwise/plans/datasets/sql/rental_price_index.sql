-- uses: rent_lines
SELECT 'Districts' AS level, 'ES' AS country_code, province_code, municipality_code, district_code, year,
    value AS rental_index
FROM rent_lines
UNION ALL
SELECT 'Municipality', 'ES', province_code, municipality_code, NULL, year, CAST(sum(exact) AS DOUBLE) / count(exact)
FROM rent_lines
GROUP BY province_code, municipality_code, year
