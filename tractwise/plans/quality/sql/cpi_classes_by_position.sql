-- uses: cpi_class_order, parsed_numbers
SELECT *, regexp_matches(clases, '^[0-9]{4}') AND label[1:4] <> clases[1:4] AS mislabelled
FROM (
    SELECT DISTINCT
        export_id, line_no, clases, CAST(position AS INTEGER) AS first_pos, coalesce(label, clases) AS label, periodo,
        value
    FROM cpi_rows
    JOIN cpi_class_order USING (clases)
    LEFT JOIN (SELECT label, row_number() OVER (ORDER BY class_pos) - 1 AS position FROM cpi_classes) USING (position)
    LEFT JOIN parsed_numbers USING (total)
    WHERE tipo_de_dato = 'Índice'
)
