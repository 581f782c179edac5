-- uses: parsed_numbers
SELECT row_number() OVER (ORDER BY value NULLS LAST, export_id, line_no) AS sort_pos, export_id, line_no, value
FROM atlas_rows LEFT JOIN parsed_numbers USING (total)
