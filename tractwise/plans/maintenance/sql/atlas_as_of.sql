-- uses: atlas_lines
SELECT *, value IS DISTINCT FROM current_value AS revised
FROM (
    SELECT
        table_no, municipality_code, district_code, section_code, year, indicator, sex, age_ranges, nationality,
        first(l.value ORDER BY landed_at DESC, export_id DESC, l.value) FILTER (landed_at < '2024-11-01') AS value,
        first(l.value ORDER BY landed_at DESC, export_id DESC, l.value) AS current_value
    FROM atlas_lines l
    GROUP BY ALL
    HAVING min(landed_at) < '2024-11-01'
)
