-- uses: census_lines
SELECT export_id, line_no, location, province_code, municipality_code, district_code, section_code FROM census_lines
