-- uses: shaped_cells
WITH kinds (kind, place, shapes) AS (
    VALUES
        ('integer', 1, ['digits', 'point_group', 'comma_group', 'point_groups', 'comma_groups']),
        ('decimal_point', 2, ['digits', 'point_group', 'comma_group', 'comma_groups', 'point_fraction', 'power']),
        ('decimal_comma', 2, ['digits', 'point_group', 'comma_group', 'point_groups', 'comma_fraction', 'power']),
        ('date', 3, ['day']),
        ('timestamp', 4, ['day', 'time']),
        ('boolean', 5, ['truth'])
),
marked AS (
    SELECT *, if(dataset = 'indicators', 'point', 'comma') AS mark, if(mark = 'point', 'comma', 'point') AS other_mark
    FROM shaped_cells
),
tried AS (
    SELECT
        dataset, header, kind, place, mark, count(shape) AS filled,
        count(*) FILTER (shape = 'code') AS codes,
        count(*) FILTER (shape IN ('point_group', 'comma_group')) AS ambiguous,
        CASE
            WHEN kind = 'integer' AND count(*) FILTER (shape IN (mark || '_groups', other_mark || '_group')) = 0
                THEN count(*) FILTER (shape = 'digits')
            ELSE count(*) FILTER (list_contains(shapes, shape))
        END AS fits
    FROM marked, kinds
    GROUP BY dataset, header, kind, place, mark
),
best AS (
    SELECT *, codes = 0 AND fits > 0 AND filled - fits <= CAST(0.1 AS DOUBLE) * filled AS is_typed
    FROM tried
    QUALIFY row_number() OVER (PARTITION BY dataset, header ORDER BY fits DESC, place, kind <> 'decimal_' || mark) = 1
)
SELECT
    dataset, header, if(is_typed, kind, 'text') AS kind, filled,
    if(is_typed, filled - fits, 0) AS misfits, if(is_typed, ambiguous, 0) AS ambiguous
FROM best
