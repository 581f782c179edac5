-- uses: census_file_rows
SELECT *, 2024 AS year FROM census_file_rows
UNION ALL BY NAME
SELECT * EXCLUDE (landed_at, edition), 2021 + edition AS year FROM census_rows
