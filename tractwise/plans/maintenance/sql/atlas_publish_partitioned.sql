-- uses: atlas_lines
SELECT
    province_code, table_no, municipality_code, district_code, section_code, year, indicator, sex, age_ranges,
    nationality,
    min(value) AS value
FROM atlas_lines
GROUP BY ALL
