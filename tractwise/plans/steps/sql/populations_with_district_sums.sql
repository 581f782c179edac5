-- uses: known_populations
SELECT municipality_code, district_code, section_code, year, CAST(sum(population) AS BIGINT) AS population
FROM known_populations
GROUP BY municipality_code, district_code, year, ROLLUP (section_code)
