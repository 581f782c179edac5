-- uses: download_links
WITH linked AS (
    SELECT
        CASE regexp_extract(href, '(t|tpx)=([0-9]{1,18})&L', 1) WHEN 't' THEN 'atlas' ELSE 'census' END AS dataset,
        CAST(regexp_extract(href, '(t|tpx)=([0-9]{1,18})&L', 2) AS BIGINT) AS export_id,
        count(*) AS links
    FROM download_links WHERE regexp_matches(href, '(t|tpx)=([0-9]{1,18})&L') GROUP BY ALL
), landed AS (
    SELECT 'atlas' AS dataset, export_id FROM atlas_rows
    UNION SELECT 'census', export_id FROM census_rows
    UNION SELECT 'census', export_id FROM export_files WHERE dataset = 'census'
)
SELECT
    dataset, export_id, coalesce(links, 0) AS links,
    CASE WHEN landed.export_id IS NULL THEN 'missing' WHEN linked.export_id IS NULL THEN 'unlisted' ELSE 'landed' END
        AS status
FROM linked FULL JOIN landed USING (dataset, export_id)
