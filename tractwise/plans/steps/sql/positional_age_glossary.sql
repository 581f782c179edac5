SELECT
    edad,
    CASE WHEN position = 0 THEN 'Total' WHEN position <= 20 THEN concat(5 * position - 5, '-', 5 * position - 1)
        WHEN position = 21 THEN '>99' ELSE edad END AS label,
    lines
FROM (
    SELECT edad, count(*) AS lines, row_number() OVER (ORDER BY min([export_id, line_no])) - 1 AS position
    FROM census_rows WHERE edad IS NOT NULL GROUP BY edad
)
