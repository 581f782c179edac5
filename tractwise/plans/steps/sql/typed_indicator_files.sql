-- uses: raw_indicator_files
WITH listed AS (
    SELECT
        *,
        ['personas', 'edad_media', 'pct_titulados', 'pct_paro', 'viviendas', 'pct_alquiler'] AS measures,
        [personas, edad_media, pct_titulados, pct_paro, viviendas, pct_alquiler] AS cells
    FROM raw_indicator_files
),
parsed AS (
    SELECT *, [
        CASE
            WHEN trim(cell, ' ') SIMILAR TO '[+-]?(0|[1-9]\d{0,14}|[1-9]\d{0,2}(,\d{3}){1,4}|[1-9][eE][+-]?\d\d?)'
                OR trim(cell, ' ') SIMILAR TO '[+-]?(0?|[1-9]\d{0,14}|[1-9]\d{0,2}(,\d{3}){1,4})\.\d+([eE][+-]?\d\d?)?'
                THEN TRY_CAST(replace(cell, ',', '') AS DOUBLE)
        END FOR cell IN cells
    ] AS figures
    FROM listed
)
SELECT
    export, cpro, cmun, dist, secc, nombre,
    figures[1] AS personas, figures[2] AS edad_media, figures[3] AS pct_titulados,
    figures[4] AS pct_paro, figures[5] AS viviendas, figures[6] AS pct_alquiler,
    nullif(array_to_string(
        [measures[n] || '=' || cells[n] FOR n IN range(1, 7) IF figures[n] IS NULL AND trim(cells[n], ' ') <> ''], '; '
    ), '') AS misfits,
    broken_line, reason
FROM parsed
