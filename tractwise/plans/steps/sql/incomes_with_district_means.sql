-- uses: incomes
SELECT municipality_code, district_code, section_code, year, avg(net_income) AS net_income
FROM incomes
WHERE level = 'Sections'
GROUP BY municipality_code, district_code, year, ROLLUP (section_code)
