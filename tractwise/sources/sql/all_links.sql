-- The links of every fetched page, in document order, with the address that each leads to.
WITH pages AS (
    SELECT
        page_id, url, page_id = max(page_id) OVER (PARTITION BY url) AS is_current,
        regexp_extract_all(
            html,
            '(?is)<!--.*?(?:-->|$)|<script\b.*?(?:</script|$)|<style\b.*?(?:</style|$)'
                || '|<[a-z](?:=\s*"[^"]*"|=\s*''[^'']*''|[^>])*>'
        ) AS tags
    FROM index_pages WHERE html IS NOT NULL
), anchors AS (
    SELECT *, regexp_extract_all(tag[3:], '[^\s/>=]+(?:\s*=\s*(?:"[^"]*"|''[^'']*''|[^\s>]*))?') AS attributes
    FROM (SELECT page_id, url, is_current, generate_subscripts(tags, 1) AS tag_pos, unnest(tags) AS tag FROM pages)
    WHERE regexp_matches(tag, '(?i)^<a[\s/]')
), written AS (
    SELECT page_id, url, is_current, tag_pos,
        regexp_replace(arg_min(attribute, attribute_pos), '^[^=]*=\s*', '') AS text
    FROM (SELECT *, generate_subscripts(attributes, 1) AS attribute_pos, unnest(attributes) AS attribute FROM anchors)
    WHERE regexp_matches(attribute, '(?i)^href\s*=')
    GROUP BY ALL
)
SELECT *, CASE WHEN href[1] = '?' THEN split_part(url, '?', 1) || href ELSE href END AS target
FROM (
    SELECT * EXCLUDE (text), replace(CASE WHEN text[1] IN ('"', '''') THEN text[2:-2] ELSE text END, '&amp;', '&')
        AS href
    FROM written WHERE text <> ''
)
