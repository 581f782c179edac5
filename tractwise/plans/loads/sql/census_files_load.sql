-- uses: census_cells
SELECT
    export_id, line_no, table_no, province_code, municipality_code, district_code, section_code, sex, age, nationality,
    birthplace, detailed_birthplace, value AS people
FROM census_cells
WHERE from_file
