-- uses: all_links
SELECT page_id, url, CAST(row_number() OVER (PARTITION BY page_id ORDER BY tag_pos) - 1 AS INTEGER) AS link_pos, href
FROM all_links
WHERE regexp_matches(href, 'capsel|Export')
