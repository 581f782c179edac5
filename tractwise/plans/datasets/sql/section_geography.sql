-- uses: current_resource_pages, portal_download_manifest
SELECT
    municipality_code, page_no, record_pos, cells[1] AS district_code, cells[2] AS section_code,
    cells[3] AS district_name, cells[4] AS geometry_etrs89, cells[5] AS geometry_wgs84, cells[6] AS neighborhood_name,
    cells[7] AS aeb_code, cells[8] AS neighborhood_code
FROM (
    SELECT
        municipality_code, page_no, CAST(generate_subscripts(records, 1) - 1 AS INTEGER) AS record_pos,
        json_extract_string(unnest(records), '$.*') AS cells
    FROM current_resource_pages
    SEMI JOIN (SELECT * FROM portal_download_manifest WHERE kind = 'geography') USING (municipality_code, resource_id)
    WHERE page_kind = 'geography'
)
WHERE len(cells) = 8
