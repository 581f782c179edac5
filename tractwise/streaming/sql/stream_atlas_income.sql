-- uses: atlas_lines
SELECT
    level, municipality_code, district_code, section_code, year,
    min(value) FILTER (indicator = 'Net income per person') AS per_person,
    min(value) FILTER (indicator = 'Net income per household') AS per_household,
    min(value) FILTER (indicator = 'Median income per consumption unit') AS median_per_unit,
    max(landed_at) AS last_landed_at
FROM atlas_lines
WHERE indicator IN ('Net income per person', 'Net income per household', 'Median income per consumption unit')
GROUP BY ALL
