-- uses: known_populations
SELECT * FROM known_populations
UNION ALL BY NAME
SELECT municipality_code, year, CAST(sum(population) AS BIGINT) AS population, 'municipal_sum' AS total
FROM known_populations GROUP BY ALL
UNION ALL BY NAME
SELECT municipality_code, year, max(population) AS population, 'largest_section' AS total FROM known_populations
GROUP BY ALL
UNION ALL BY NAME
SELECT year, CAST(sum(population) AS BIGINT) AS population, 'national_sum' AS total FROM known_populations GROUP BY ALL
