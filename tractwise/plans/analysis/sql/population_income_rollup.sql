-- uses: inhabited_sections
SELECT
    level, area_code, year, count(*) AS sections, CAST(sum(population) AS BIGINT) AS population,
    sum(population * net_income) / sum(population) FILTER (net_income IS NOT NULL) AS net_income
FROM (
    SELECT
        year, population, net_income,
        unnest(['Districts', 'Municipality', 'Province', 'Community', 'National']) AS level,
        unnest([section_id[1:7], section_id[1:5], section_id[1:2], community_code, 'ES']) AS area_code
    FROM inhabited_sections LEFT JOIN provinces USING (province_code)
)
GROUP BY ALL
