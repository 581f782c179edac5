-- uses: parsed_numbers, census_lines
SELECT
    source, table_no, CAST(CAST(landed_at AS DATE) AS TIMESTAMP) AS window_start, count(*) AS deliveries,
    count(DISTINCT (export_id, line_no)) AS lines,
    count(DISTINCT (export_id, line_no)) FILTER (value IS NULL) AS missing_figures
FROM (
    SELECT 'atlas' AS source, table_no, landed_at, export_id, line_no, value FROM atlas_rows
    LEFT JOIN parsed_numbers USING (total)
    UNION ALL
    SELECT 'census', table_no, landed_at, export_id, line_no, value FROM census_lines
)
GROUP BY ALL
