-- uses: indicator_cells
SELECT
    export_id, line_no,
    min(cell) FILTER (header = 'cpro') || min(cell) FILTER (header = 'cmun') || min(cell) FILTER (header = 'dist')
        || min(cell) FILTER (header = 'secc') AS section_id,
    min(cell) FILTER (header = 'nombre') AS nombre,
    min(value) FILTER (header = 'personas') AS personas,
    min(value) FILTER (header = 'edad_media') AS edad_media,
    min(value) FILTER (header = 'pct_titulados') AS pct_titulados,
    min(value) FILTER (header = 'pct_paro') AS pct_paro,
    min(value) FILTER (header = 'viviendas') AS viviendas,
    min(value) FILTER (header = 'pct_alquiler') AS pct_alquiler
FROM indicator_cells
WHERE NOT repeated_header
GROUP BY export_id, line_no
HAVING count(*) FILTER (header IN ('cpro', 'cmun', 'dist', 'secc')) = 4
