-- uses: price_lines
WITH figures AS (
    SELECT
        year, month,
        'CPI 2015 base ~ Class:' || CASE WHEN regexp_matches(clases, '^[0-9]{4}')
            THEN trim(coalesce(label, clases), ' ')
            ELSE 'General' END AS name,
        min(value) AS value
    FROM price_lines
    LEFT JOIN (SELECT label[1:4] AS code, arg_min(label, class_pos) AS label FROM cpi_classes
        GROUP BY 1) ON code = clases[1:4]
    WHERE tipo_de_dato = 'Índice'
    GROUP BY ALL
)
SELECT 'ES' AS country_code, year, month, name, value
FROM (SELECT *, unnest((SELECT list(DISTINCT name) FROM figures)) AS name
    FROM (SELECT DISTINCT year, month FROM figures))
LEFT JOIN figures USING (year, month, name)
