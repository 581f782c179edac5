-- uses: indicator_cells, section_indicators_load
SELECT export_id, line_no, cell AS pct_paro, value IS NOT NULL AS is_numeric
FROM section_indicators_load
LEFT JOIN (SELECT * FROM indicator_cells WHERE header = 'pct_paro') USING (export_id, line_no)
