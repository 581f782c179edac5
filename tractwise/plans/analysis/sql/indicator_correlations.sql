-- uses: income_atlas
SELECT
    year, a.name AS name_a, b.name AS name_b, count(*) AS sections,
    CASE WHEN count(DISTINCT a.value) > 1 AND count(DISTINCT b.value) > 1 THEN corr(a.value, b.value) END AS correlation
FROM income_atlas a JOIN income_atlas b USING (municipality_code, district_code, section_code, year)
WHERE a.municipality_name IS NOT DISTINCT FROM b.municipality_name AND a.name < b.name
GROUP BY ALL
