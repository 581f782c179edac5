-- uses: census_lines
SELECT export_id, line_no, location FROM census_lines
