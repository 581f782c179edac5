-- uses: all_links
SELECT page_id, CAST(row_number() OVER (PARTITION BY page_id ORDER BY tag_pos) - 1 AS INTEGER) AS link_pos, href
FROM all_links
WHERE href LIKE 'http:%' OR href LIKE 'https:%' OR href LIKE 'mailto:%'
