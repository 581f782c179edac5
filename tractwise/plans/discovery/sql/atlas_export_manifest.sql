-- uses: menu_links, download_links
SELECT *, 'https://stats.example/files/t/en/csv_bd/' || table_id || '.csv?nocab=1' AS download_url
FROM (
    SELECT
        m.url AS root_url, m.link_pos AS group_pos, m.target AS group_url, d.link_pos AS table_pos,
        nullif(regexp_extract(d.href, 't=([A-Za-z0-9_]+)&L', 1), '') AS table_id
    FROM menu_links m JOIN download_links d ON d.url = m.target
    WHERE ends_with(m.url, '?padre=7132')
)
