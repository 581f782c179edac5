-- uses: incomes
WITH placed AS (
    SELECT
        province_code, section_id, year,
        CAST(1 + 5 * (rank() OVER (PARTITION BY year ORDER BY net_income) - 1) // count(*) OVER (PARTITION BY year)
            AS INTEGER)
            AS quintile
    FROM incomes WHERE level = 'Sections'
)
SELECT *, sections / sum(sections) OVER (PARTITION BY province_code, year, from_quintile) AS share
FROM (
    SELECT t.province_code, t.year, f.quintile AS from_quintile, t.quintile AS to_quintile, count(*) AS sections
    FROM placed t JOIN placed f ON f.section_id = t.section_id AND f.year = t.year - 1
    GROUP BY ALL
)
