-- uses: rent_lines
SELECT value AS rental_index, export_id, line_no FROM rent_lines ORDER BY value NULLS LAST, export_id, line_no
