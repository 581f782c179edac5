-- uses: section_counts
SELECT community_code, year, community_population, province_code
FROM (
    SELECT community_code, year, CAST(sum(population) AS BIGINT) AS community_population
    FROM section_counts LEFT JOIN provinces USING (province_code) WHERE population IS NOT NULL GROUP BY ALL
)
FULL JOIN provinces USING (community_code)
