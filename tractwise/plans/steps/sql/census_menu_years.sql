-- uses: menu_links
WITH markers AS (
    SELECT r.root_url, r.menu_url, min(m.link_pos) AS marker_pos
    FROM (
        SELECT url AS root_url, arg_max(href, link_pos) AS marker, arg_max(target, link_pos) AS menu_url
        FROM menu_links WHERE ends_with(url, '?padre=10358') GROUP BY url
    ) r
    JOIN menu_links m ON m.url = r.menu_url AND m.href = r.marker
    GROUP BY ALL
)
SELECT root_url, 2020 + link_pos - marker_pos AS year, target AS year_url
FROM markers JOIN menu_links ON url = menu_url AND link_pos > marker_pos
