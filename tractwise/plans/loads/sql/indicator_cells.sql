-- uses: file_cells
SELECT
    *,
    CASE WHEN regexp_full_match(trim(cell, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(TRY_CAST(cell AS DOUBLE)) THEN TRY_CAST(cell AS DOUBLE) END AS value
FROM file_cells
WHERE dataset = 'indicators'
