-- uses: census_entries
SELECT level, municipality_code, district_code, section_code, year, name, value
FROM census_entries
WHERE from_file OR year <> 2024
