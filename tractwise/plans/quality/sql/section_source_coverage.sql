-- uses: atlas_lines, census_lines, section_geography
SELECT
    section_id, CAST(coalesce(a.years, 0) AS INTEGER) AS atlas_years,
    CAST(coalesce(c.years, 0) AS INTEGER) AS census_years,
    coalesce(records, 0) AS geography_records, a.years + c.years + records IS NOT NULL AS in_all
FROM (SELECT section_id, count(DISTINCT year) AS years FROM atlas_lines GROUP BY ALL) a
FULL JOIN (SELECT section_id, count(DISTINCT year) AS years FROM census_lines GROUP BY ALL) c USING (section_id)
FULL JOIN (
    SELECT municipality_code || district_code || section_code AS section_id, count(*) AS records FROM section_geography
    GROUP BY ALL
) USING (section_id)
WHERE section_id IS NOT NULL
