-- uses: price_lines
SELECT year, month, min(exact) AS price
FROM price_lines
WHERE clases = 'Índice general' AND tipo_de_dato = 'Índice'
GROUP BY ALL
HAVING price > 0
