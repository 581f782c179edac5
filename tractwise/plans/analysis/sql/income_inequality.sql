-- The Gini index as one minus twice the area under the Lorenz curve.
-- uses: atlas_lines
WITH sections AS (
    SELECT
        municipality_code, year, section_id,
        min(value) FILTER (indicator = 'Net income per person') AS income,
        min(value) FILTER (indicator = 'Residents') AS people
    FROM atlas_lines WHERE level = 'Sections' GROUP BY ALL HAVING income > 0 AND people > 0
)
SELECT
    municipality_code, year, count(*) AS sections, sum(people) AS residents,
    sum(people * income) / sum(people) AS mean_income,
    1 - sum(people * (2 * earned - people * income)) / (sum(people) * sum(people * income)) AS gini,
    max(income) / min(income) AS top_bottom_ratio
FROM (SELECT *, sum(people * income) OVER (PARTITION BY municipality_code, year ORDER BY income, section_id) AS earned
    FROM sections)
GROUP BY ALL
HAVING count(DISTINCT income) > 1
