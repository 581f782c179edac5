-- uses: all_links
SELECT url, href, CAST(row_number() OVER (PARTITION BY url ORDER BY tag_pos) - 1 AS INTEGER) AS link_pos
FROM all_links
WHERE is_current AND contains(href, 'Export')
