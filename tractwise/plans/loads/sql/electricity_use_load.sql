-- uses: file_cells
WITH lines AS (
    SELECT
        min(cell) FILTER (header = 'Secciones') AS section,
        min(cell) FILTER (header = 'Percentil') AS percentile,
        replace(trim(min(cell) FILTER (header = 'Total'), ' '), '.', '') AS plain
    FROM file_cells
    WHERE dataset = 'electricity' AND NOT repeated_header
    GROUP BY export_id, line_no
    HAVING count(*) FILTER (header IN ('Secciones', 'Percentil', 'Total')) = 3
)
SELECT
    section[1:10] AS section_id,
    min(value) FILTER (percentile = 'Percentil 10') AS p10,
    min(value) FILTER (percentile = 'Percentil 25') AS p25,
    min(value) FILTER (percentile = 'Percentil 50') AS p50,
    min(value) FILTER (percentile = 'Percentil 75') AS p75,
    min(value) FILTER (percentile = 'Percentil 90') AS p90
FROM (
    SELECT
        *,
        CASE WHEN regexp_full_match(plain, '[+-]?[0-9]{1,15}(,[0-9]{1,6})?')
            THEN CAST(replace(plain, ',', '.') AS DOUBLE) END AS value
    FROM lines
)
WHERE regexp_matches(section, '^[0-9]{10}')
GROUP BY ALL
