-- uses: census_menu_years, download_links
SELECT *, 'https://stats.example/files/tpx/es/csv_bd/' || table_id || '.csv?nocab=1' AS download_url
FROM (
    SELECT root_url, year, year_url, link_pos AS table_pos,
        nullif(regexp_extract(href, 'tpx=([A-Za-z0-9_]+)&L', 1), '') AS table_id
    FROM census_menu_years JOIN download_links ON url = year_url
)
