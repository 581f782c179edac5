SELECT export_id, line_no, distritos, periodo, total FROM rent_rows WHERE tipo_de_dato = 'Variación anual'
