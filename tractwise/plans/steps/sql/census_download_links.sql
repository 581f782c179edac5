-- uses: all_links
SELECT
    page_id, CAST(row_number() OVER (PARTITION BY page_id ORDER BY tag_pos) - 1 AS INTEGER) AS link_pos, href,
    nullif(regexp_extract(href, 'tpx=([A-Za-z0-9_]+)&L', 1), '') AS table_id,
    'https://stats.example/files/tpx/es/csv_bd/' || table_id || '.csv?nocab=1' AS download_url
FROM all_links
WHERE contains(href, 'Export')
