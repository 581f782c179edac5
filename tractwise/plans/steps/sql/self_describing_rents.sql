SELECT export_id, line_no, tipo_de_dato, periodo, 'ES' AS country_code, 'Rents' AS subject, distritos AS area,
    total AS figure
FROM rent_rows
