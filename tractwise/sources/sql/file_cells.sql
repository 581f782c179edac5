-- The fields of all intact lines under their headers, and whether the file names a column twice.
-- uses: file_body_lines
SELECT
    export_id, dataset, table_no, line_no, unnest(header) AS header, nullif(unnest(fields), '') AS cell,
    list_unique([name FOR name IN header IF name <> '']) < len([name FOR name IN header IF name <> ''])
        AS repeated_header
FROM file_body_lines
WHERE intact
