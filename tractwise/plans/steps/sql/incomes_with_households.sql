-- uses: atlas_lines
SELECT
    municipality_code, district_code, section_code, year,
    min(value) FILTER (indicator = 'Net income per person') AS net_income,
    min(value) FILTER (indicator = 'Tamaño medio del hogar') AS household_size,
    min(value) FILTER (indicator = 'Mean age') AS mean_age
FROM atlas_lines
GROUP BY ALL
HAVING bool_or(indicator = 'Net income per person') AND bool_or(indicator IN ('Tamaño medio del hogar', 'Mean age'))
