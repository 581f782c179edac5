-- uses: census_lines
SELECT
    province_code, municipality_code, district_code, section_code, section_id, year,
    min(value) FILTER (edad = 'Total') AS population,
    min(value) FILTER (nacionalidad = 'Extranjera') AS foreign_nationals,
    min(value) FILTER (nacionalidad = 'Española') AS spanish_nationals
FROM census_lines
WHERE section_id IS NOT NULL AND sexo = 'Ambos sexos'
GROUP BY ALL
