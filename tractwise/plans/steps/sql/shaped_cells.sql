-- Every named cell of the lines that a scan can read, with its shape. A blank cell has none.
-- uses: scanned_lines
SELECT
    dataset, header,
    CASE
        WHEN cell IS NULL THEN NULL
        WHEN cell SIMILAR TO '[+-]?(0|[1-9]\d{0,14})' THEN 'digits'
        WHEN cell SIMILAR TO '\d+|0\d[\d.,]*' THEN 'code'
        WHEN cell SIMILAR TO '[+-]?[1-9]\d{0,2}\.\d{3}' THEN 'point_group'
        WHEN cell SIMILAR TO '[+-]?[1-9]\d{0,2},\d{3}' THEN 'comma_group'
        WHEN cell SIMILAR TO '[+-]?[1-9]\d{0,2}(\.\d{3}){2,4}' THEN 'point_groups'
        WHEN cell SIMILAR TO '[+-]?[1-9]\d{0,2}(,\d{3}){2,4}' THEN 'comma_groups'
        WHEN cell SIMILAR TO '[+-]?(0?|[1-9]\d{0,14}|[1-9]\d{0,2}(,\d{3}){1,4})\.\d+([eE][+-]?\d\d?)?'
            THEN 'point_fraction'
        WHEN cell SIMILAR TO '[+-]?(0?|[1-9]\d{0,14}|[1-9]\d{0,2}(\.\d{3}){1,4}),\d+([eE][+-]?\d\d?)?'
            THEN 'comma_fraction'
        WHEN cell SIMILAR TO '[+-]?[1-9][eE][+-]?\d\d?' THEN 'power'
        WHEN cell IN ('true', 'True', 'TRUE', 'false', 'False', 'FALSE') THEN 'truth'
        WHEN cell[:10] NOT SIMILAR TO '[1-9]\d{3}-\d\d-\d\d' OR TRY_CAST(cell[:10] AS DATE) IS NULL THEN 'other'
        WHEN cell[11:] = '' THEN 'day'
        WHEN cell[11:] SIMILAR TO '[T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?' THEN 'time'
        ELSE 'other'
    END AS shape
FROM (
    SELECT dataset, unnest(header) AS header, nullif(trim(unnest(fields), ' '), '') AS cell
    FROM scanned_lines WHERE reason IS NULL AND dataset IN ('census', 'indicators', 'electricity')
)
WHERE header <> ''
