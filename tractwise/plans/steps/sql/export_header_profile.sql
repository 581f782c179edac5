-- uses: scanned_lines
SELECT
    dataset, header,
    CASE dataset
        WHEN 'census' THEN header IN (
            'Sección censal', 'Total Nacional', 'Provincias', 'Municipios', 'Secciones', 'Total', 'Sexo',
            'Edad (grupos quinquenales)', 'Nacionalidad (española/extranjera)',
            'Lugar de nacimiento (España/extranjero)', 'Relación entre lugar de nacimiento y lugar de residencia'
        )
        WHEN 'indicators' THEN header IN (
            'cpro', 'cmun', 'dist', 'secc', 'nombre', 'personas', 'edad_media', 'pct_titulados', 'pct_paro',
            'viviendas', 'pct_alquiler'
        )
        ELSE header IN ('Secciones', 'Percentil', 'Total')
    END AS known,
    count(DISTINCT export_id) AS files, count(*) AS cells, count(cell) AS filled, min(cell) AS example
FROM (
    SELECT export_id, dataset, unnest(header) AS header, nullif(unnest(fields), '') AS cell
    FROM scanned_lines WHERE reason IS NULL AND dataset IN ('census', 'indicators', 'electricity')
)
WHERE header <> ''
GROUP BY dataset, header
