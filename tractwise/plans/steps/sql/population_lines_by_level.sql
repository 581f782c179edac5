-- uses: census_lines
SELECT
    CASE WHEN province_code IS NULL THEN 'National' WHEN municipality_code IS NULL THEN 'Province' ELSE level END
        AS level,
    year, value AS population, province_code, municipality_code, district_code, section_code
FROM census_lines
WHERE sexo = 'Ambos sexos' AND edad = 'Total' AND (province_code IS NOT NULL OR location = 'Total Nacional')
