-- The usable atlas lines with their codes, year, column name and figure.
-- uses: parsed_numbers
SELECT
    *,
    CASE WHEN section_code IS NOT NULL THEN 'Sections' WHEN district_code IS NOT NULL THEN 'Districts'
        ELSE 'Municipality' END AS level,
    municipality_code || district_code || section_code AS section_id,
    concat_ws(
        ' ~ ',
        indicator,
        'Sex:' || nullif(sex, 'Total'),
        'Nationality:' || CASE nationality WHEN 'Extranjera' THEN 'Foreign' ELSE nationality END,
        'Age:' || CASE age_ranges WHEN 'Less than 18 years' THEN '<18' WHEN 'From 18 to 64 years old' THEN '18-64'
            WHEN '65 and over' THEN '>64' ELSE age_ranges END
    ) AS name
FROM (
    SELECT
        export_id, line_no, landed_at, table_no, sex, age_ranges, nationality, value,
        nullif(municipalities[1:2], '') AS province_code,
        nullif(municipalities[1:5], '') AS municipality_code,
        nullif(municipalities[7:], '') AS municipality_name,
        nullif(distritos[6:7], '') AS district_code,
        nullif(secciones[8:10], '') AS section_code,
        CASE WHEN regexp_full_match(periodo, '[0-9]{4}') THEN CAST(periodo AS INTEGER) END AS year,
        trim(indicator, ' ') AS indicator
    FROM atlas_rows LEFT JOIN parsed_numbers USING (total)
)
WHERE municipality_code IS NOT NULL AND year IS NOT NULL AND indicator <> ''
    AND (section_code IS NULL OR district_code IS NOT NULL)
