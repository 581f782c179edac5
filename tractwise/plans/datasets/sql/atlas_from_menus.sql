-- uses: atlas_lines, atlas_export_manifest
WITH lines AS (
    SELECT
        l.*, root_url, group_pos, table_pos,
        [municipality_code, municipality_name, district_code, section_code] AS place
    FROM atlas_lines l
    JOIN (SELECT root_url, group_pos, table_id, min(table_pos) AS table_pos FROM atlas_export_manifest GROUP BY ALL)
        ON table_id = CAST(export_id AS VARCHAR)
), owned AS (
    SELECT * FROM lines
    QUALIFY table_pos = min(table_pos) OVER (PARTITION BY root_url, group_pos, name)
        AND count(DISTINCT export_id) OVER (PARTITION BY root_url, group_pos, place, year)
            = count(DISTINCT export_id) OVER (PARTITION BY root_url, group_pos)
)
SELECT
    root_url, group_pos, level, municipality_code, municipality_name, district_code, section_code, year, name,
    min(value) AS value, export_id
FROM owned
WHERE value IS NOT NULL
GROUP BY ALL
