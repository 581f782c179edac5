-- uses: incomes, district_rents
SELECT municipality_code, district_code, section_code, year, net_income FROM incomes
UNION ALL BY NAME
SELECT * FROM district_rents
