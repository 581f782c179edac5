-- uses: atlas_lines
SELECT level, province_code, municipality_code, district_code, section_code, section_id, year, min(value) AS net_income
FROM atlas_lines
WHERE indicator = 'Net income per person' AND value IS NOT NULL
GROUP BY ALL
