-- The data lines of the accepted census files, in the columns of census_rows.
-- uses: file_cells, export_file_check
SELECT
    export_id, line_no, table_no,
    min(cell) FILTER (header = 'Sección censal') AS seccion_censal,
    min(cell) FILTER (header = 'Total Nacional') AS total_nacional,
    min(cell) FILTER (header = 'Provincias') AS provincias,
    min(cell) FILTER (header = 'Municipios') AS municipios,
    min(cell) FILTER (header = 'Secciones') AS secciones,
    min(cell) FILTER (header = 'Sexo') AS sexo,
    min(cell) FILTER (header = 'Edad (grupos quinquenales)') AS edad,
    min(cell) FILTER (header = 'Nacionalidad (española/extranjera)') AS nacionalidad,
    min(cell) FILTER (header = 'Lugar de nacimiento (España/extranjero)') AS lugar_nacimiento,
    min(cell) FILTER (header = 'Relación entre lugar de nacimiento y lugar de residencia') AS relacion_nacimiento,
    min(cell) FILTER (header = 'Total') AS total
FROM file_cells
WHERE export_id IN (SELECT export_id FROM export_file_check
    WHERE dataset = 'census' AND status IN ('ok', 'broken_lines'))
GROUP BY ALL
