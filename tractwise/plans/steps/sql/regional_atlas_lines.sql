-- uses: atlas_lines
SELECT export_id, line_no, municipality_code, district_code, section_code, year, indicator, value
FROM atlas_lines
WHERE province_code IN ('08', '17', '25', '43')
