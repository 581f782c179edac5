-- uses: file_lines, file_body_lines
WITH heads AS (
    SELECT
        export_id, dataset, line = '' AS is_empty, fields AS header,
        CASE dataset
            WHEN 'census' THEN ['Sección censal', 'Total Nacional', 'Provincias', 'Municipios', 'Secciones', 'Sexo',
                'Edad (grupos quinquenales)', 'Nacionalidad (española/extranjera)',
                'Lugar de nacimiento (España/extranjero)',
                'Relación entre lugar de nacimiento y lugar de residencia', 'Total']
            WHEN 'indicators' THEN ['cpro', 'cmun', 'dist', 'secc', 'nombre', 'personas', 'edad_media', 'pct_titulados',
                'pct_paro', 'viviendas', 'pct_alquiler']
            WHEN 'electricity' THEN ['Secciones', 'Percentil', 'Total']
            ELSE [] END AS known,
        CASE dataset
            WHEN 'census' THEN list_contains(fields, 'Total') AND list_has_any(fields, ['Sección censal', 'Secciones'])
            WHEN 'indicators' THEN list_has_all(fields, ['cpro', 'cmun', 'dist', 'secc'])
            WHEN 'electricity' THEN list_has_all(fields, ['Secciones', 'Percentil', 'Total'])
            ELSE true END AS has_required
    FROM file_lines WHERE line_no = 1
), counts AS (
    SELECT export_id, count(*) FILTER (intact) AS good, count(*) FILTER (NOT intact) AS broken FROM file_body_lines
    GROUP BY ALL
)
SELECT
    export_id, dataset,
    CASE WHEN is_empty THEN 'empty' WHEN len(strangers) > 0 THEN 'unknown_header'
        WHEN list_unique(header) < len(header) THEN 'repeated_header' WHEN NOT has_required THEN 'missing_header'
        WHEN broken > 0 THEN 'broken_lines' ELSE 'ok' END AS status,
    nullif(strangers[1], '') AS unknown_header,
    CAST(CASE WHEN is_empty THEN 0 ELSE len(header) END AS INTEGER) AS header_fields,
    coalesce(good, 0) AS data_lines, coalesce(broken, 0) AS broken_lines
FROM (SELECT *, [name FOR name IN header IF NOT list_contains(known, name)] AS strangers FROM heads)
LEFT JOIN counts USING (export_id)
