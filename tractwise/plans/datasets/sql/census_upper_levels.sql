-- uses: census_lines
WITH lines AS (
    SELECT
        *,
        table_no = min(table_no) OVER (PARTITION BY year, name) AS owned,
        count(DISTINCT table_no) OVER (PARTITION BY year) AS needed
    FROM census_lines
    WHERE location = 'Total Nacional' OR (province_code IS NOT NULL AND municipality_code IS NULL)
)
SELECT
    CASE WHEN province_code IS NULL THEN 'National' ELSE 'Province' END AS level,
    'ES' AS country_code, province_code, year,
    min(value) FILTER (owned AND name = 'Population') AS population,
    min(value) FILTER (owned AND name = 'Population ~ Sex:Males') AS males,
    min(value) FILTER (owned AND name = 'Population ~ Sex:Females') AS females,
    min(value) FILTER (owned AND name = 'Population ~ Nationality:Foreign') AS foreign_nationals,
    min(value) FILTER (owned AND name = 'Population ~ Place of birth:Foreign country') AS born_abroad,
    min(value) FILTER (owned AND name = 'Population ~ Age:>99') AS aged_over_99
FROM lines
GROUP BY province_code, year
HAVING count(DISTINCT table_no) = min(needed)
