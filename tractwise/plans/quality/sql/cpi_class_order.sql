SELECT clases, row_number() OVER (ORDER BY min([export_id, line_no])) - 1 AS position
FROM cpi_rows
WHERE tipo_de_dato = 'Índice' AND clases IS NOT NULL
GROUP BY clases
