-- uses: atlas_lines
WITH places AS (
    SELECT
        level, province_code, municipality_code, municipality_name, district_code, section_code, year, tables_of_codes,
        list(DISTINCT table_no) AS seen
    FROM (
        SELECT *, count(DISTINCT table_no) OVER (PARTITION BY municipality_code, district_code, section_code, year)
            AS tables_of_codes
        FROM atlas_lines
    )
    GROUP BY ALL
)
SELECT
    level, municipality_code, municipality_name, district_code, section_code, year,
    array_to_string([number FOR number IN list_sort(needed) IF NOT list_contains(seen, number)], ',') AS missing_tables,
    CASE WHEN tables_of_codes = len(needed) THEN 'name_differs' ELSE 'absent' END AS cause
FROM places JOIN (SELECT province_code, list(DISTINCT table_no) AS needed FROM atlas_lines GROUP BY ALL)
    USING (province_code)
WHERE len(seen) < len(needed)
