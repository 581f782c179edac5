-- uses: parsed_numbers
SELECT
    export_id, line_no, landed_at, distritos[1:2] AS province_code, distritos[1:5] AS municipality_code,
    distritos[6:7] AS district_code, CAST(periodo AS INTEGER) AS year, exact, value
FROM rent_rows LEFT JOIN parsed_numbers USING (total)
WHERE tipo_de_dato = 'Índice' AND length(distritos) > 5 AND regexp_full_match(periodo, '[0-9]{4}')
