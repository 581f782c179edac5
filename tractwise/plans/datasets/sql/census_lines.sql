-- uses: census_cells
SELECT * FROM census_cells WHERE NOT from_file
