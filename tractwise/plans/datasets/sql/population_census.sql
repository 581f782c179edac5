-- uses: census_entries
SELECT level, 'ES' AS country_code, province_code, municipality_code, district_code, section_code, year, name, value
FROM census_entries
WHERE NOT from_file
