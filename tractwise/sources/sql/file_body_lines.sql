-- The non-empty lines after each file's header, and whether they match it.
-- uses: file_lines
SELECT b.*, h.fields AS header, len(b.fields) = len(h.fields) AND NOT b.open_quote AS intact
FROM file_lines b JOIN file_lines h ON h.export_id = b.export_id AND h.line_no = 1
WHERE b.line_no > 1 AND b.line <> '' AND h.line <> ''
