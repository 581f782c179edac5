-- uses: census_lines
WITH bands AS (
    SELECT section_id, year, sex, edad, CAST(regexp_extract(edad, '[0-9]+') AS INTEGER) AS lowest, min(value) AS people
    FROM census_lines
    WHERE section_id IS NOT NULL AND sex IN ('Total', 'Males', 'Females')
        AND regexp_full_match(edad, 'De [0-9]{1,3} a [0-9]{1,3} años|100 y más años')
    GROUP BY ALL
)
SELECT *, (young + elderly) / nullif(working_age, 0) AS dependency_ratio, elderly / nullif(young, 0) AS ageing_ratio
FROM (
    SELECT
        section_id, year, sex,
        CAST(coalesce(sum(people) FILTER (lowest < 15), 0) AS BIGINT) AS young,
        CAST(coalesce(sum(people) FILTER (lowest BETWEEN 15 AND 64), 0) AS BIGINT) AS working_age,
        CAST(coalesce(sum(people) FILTER (lowest > 64), 0) AS BIGINT) AS elderly
    FROM bands GROUP BY ALL
)
