-- uses: indicator_cells, section_indicators_load
SELECT
    export_id, line_no,
    min(cell) FILTER (header = 'cpro') || min(cell) FILTER (header = 'cmun') AS municipality_code,
    municipality_code || min(cell) FILTER (header = 'dist') AS district_id,
    section_id, nombre AS name
FROM section_indicators_load JOIN indicator_cells USING (export_id, line_no)
GROUP BY export_id, line_no, section_id, nombre
