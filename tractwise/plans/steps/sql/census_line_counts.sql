-- uses: census_lines
SELECT export_id, line_no, value AS total FROM census_lines
