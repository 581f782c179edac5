-- Five indicators side by side for every kept place-year, even one without any figure.
-- uses: income_atlas, atlas_place_years
SELECT
    level, municipality_code, municipality_name, district_code, section_code, year,
    min(value) FILTER (name = 'Net income per person') AS net_income,
    min(value) FILTER (name = 'Gross income per person') AS gross_income,
    min(value) FILTER (name = 'Low income share') AS low_income,
    min(value) FILTER (name = 'Low income share ~ Age:>64') AS low_income_over_64,
    min(value) FILTER (name = 'Low income share ~ Nationality:Foreign') AS low_income_foreign
FROM (SELECT * FROM income_atlas UNION ALL BY NAME SELECT * FROM atlas_place_years)
GROUP BY ALL
