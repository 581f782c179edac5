-- Every line of every landed file, split into fields. Line 1 is the header.
SELECT
    * EXCLUDE (lines),
    dataset = 'indicators' AND (length(line) - length(replace(line, '"', ''))) % 2 = 1 AS open_quote,
    CASE WHEN dataset = 'indicators' THEN [
        CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(',' || line, ',((?:[^",]|"[^"]*(?:"|$))*)', 1)
    ] ELSE string_split(line, chr(9)) END AS fields
FROM (
    SELECT *, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM (
        SELECT
            export_id, dataset, table_no,
            regexp_split_to_array(regexp_replace(coalesce(content, ''), '^\x{FEFF}', ''), '\r?\n') AS lines
        FROM export_files
    )
)
