-- uses: indicator_cells
SELECT
    header, count(*) AS cells, count(*) - count(cell) AS null_cells, count(value) AS numeric_cells,
    count(cell) - count(value) AS text_cells, min(cell) FILTER (value IS NULL) AS first_text
FROM indicator_cells
WHERE header <> ''
GROUP BY header
