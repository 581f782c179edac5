-- uses: section_counts, incomes
SELECT c.*, net_income FROM section_counts c LEFT JOIN incomes USING (section_id, year) WHERE population > 0
