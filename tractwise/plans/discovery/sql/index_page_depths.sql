-- uses: all_links
WITH RECURSIVE landed AS (
    SELECT DISTINCT url FROM index_pages WHERE html IS NOT NULL
), reached(url, depth, root_url) USING KEY (url) AS (
    SELECT url, 0, url FROM landed WHERE ends_with(url, '?padre=7132') OR ends_with(url, '?padre=10358')
    UNION ALL
    SELECT l.target, min(r.depth) + 1, min(r.root_url)
    FROM reached r JOIN all_links l ON l.url = r.url AND l.is_current
    WHERE l.target NOT IN (SELECT url FROM recurring.reached)
    GROUP BY l.target
)
SELECT url, depth, root_url FROM landed LEFT JOIN reached USING (url)
