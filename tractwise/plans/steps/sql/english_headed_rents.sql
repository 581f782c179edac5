SELECT export_id, line_no, distritos AS district, tipo_de_dato AS measure, periodo AS period, total AS figure
FROM rent_rows
