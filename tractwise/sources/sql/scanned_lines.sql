-- The lines that a scan reads, with the reason for which it finds one broken. A broken line has no fields.
-- uses: file_lines
SELECT * REPLACE (CASE WHEN reason IS NULL THEN fields END AS fields)
FROM (
    SELECT
        b.export_id, b.dataset, b.line, b.fields, h.fields AS header,
        CASE
            WHEN h.line = '' THEN 'empty'
            WHEN list_unique([name FOR name IN h.fields IF name <> '']) < len([name FOR name IN h.fields IF name <> ''])
                THEN 'repeated_header'
            WHEN b.open_quote THEN 'unclosed_quote'
            WHEN len(b.fields) > len(h.fields) THEN 'too_many_fields'
        END AS reason
    FROM file_lines b JOIN file_lines h ON h.export_id = b.export_id AND h.line_no = 1
    WHERE b.line NOT IN ('', h.line, chr(65279) || h.line)
)
