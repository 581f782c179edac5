-- uses: parsed_numbers
SELECT export_id, line_no, value AS total FROM atlas_rows LEFT JOIN parsed_numbers USING (total)
