-- uses: census_lines
SELECT export_id, line_no, age AS edad FROM census_lines
