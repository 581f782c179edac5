-- uses: section_counts, incomes, district_rents
SELECT section_id, year, community_code, population, foreign_nationals, net_income, district_income, rental_index
FROM section_counts
LEFT JOIN provinces USING (province_code)
LEFT JOIN (SELECT section_id, year, net_income FROM incomes) USING (section_id, year)
LEFT JOIN (
    SELECT municipality_code, district_code, year, net_income AS district_income FROM incomes WHERE level = 'Districts'
) USING (municipality_code, district_code, year)
LEFT JOIN district_rents USING (municipality_code, district_code, year)
WHERE population IS NOT NULL
