SELECT municipalities, row_number() OVER (ORDER BY min([export_id, line_no])) - 1 AS position
FROM atlas_rows
WHERE municipalities IS NOT NULL
GROUP BY municipalities
