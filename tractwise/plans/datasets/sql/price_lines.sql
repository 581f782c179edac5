-- uses: parsed_numbers
SELECT clases, tipo_de_dato, CAST(periodo[1:4] AS INTEGER) AS year, CAST(periodo[6:7] AS INTEGER) AS month, exact, value
FROM cpi_rows LEFT JOIN parsed_numbers USING (total)
WHERE clases IS NOT NULL AND regexp_full_match(periodo, '[0-9]{4}M(0[1-9]|1[0-2])')
