-- uses: census_lines
SELECT export_id, line_no, sex AS sexo, nationality AS nacionalidad FROM census_lines
