-- uses: atlas_lines, atlas_place_years
SELECT
    p.level, 'ES' AS country_code, p.province_code, p.municipality_code, p.municipality_name, p.district_code,
    p.section_code, p.year, l.name, min(l.value) AS value
FROM atlas_lines l
JOIN (SELECT province_code, name, min(table_no) AS table_no FROM atlas_lines GROUP BY ALL)
    USING (province_code, name, table_no)
JOIN atlas_place_years p ON p.municipality_code = l.municipality_code AND p.year = l.year
    AND p.municipality_name IS NOT DISTINCT FROM l.municipality_name
    AND p.district_code IS NOT DISTINCT FROM l.district_code
    AND p.section_code IS NOT DISTINCT FROM l.section_code
WHERE l.value IS NOT NULL
GROUP BY ALL
