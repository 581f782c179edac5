-- uses: atlas_lines
SELECT
    table_no, municipality_code, district_code, section_code, year, indicator, sex, age_ranges, nationality, value,
    export_id, landed_at
FROM atlas_lines
QUALIFY row_number() OVER (
    PARTITION BY table_no, municipality_code, district_code, section_code, year, indicator, sex, age_ranges, nationality
    ORDER BY landed_at DESC, export_id DESC, value NULLS LAST
) = 1
