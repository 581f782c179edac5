-- uses: all_links
SELECT page_id, CAST(row_number() OVER page - 1 AS INTEGER) AS link_pos, href
FROM all_links
WINDOW page AS (PARTITION BY page_id ORDER BY tag_pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY bool_or(contains(href, 'capsel')) OVER page
