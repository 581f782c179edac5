SELECT url, page_id, fetched_at, html IS NULL AS failed FROM index_pages
QUALIFY page_id = max(page_id) OVER (PARTITION BY url)
