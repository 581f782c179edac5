-- Once the stream has caught up, its table holds what a scan of all files gives.
-- uses: raw_census_files
SELECT * FROM raw_census_files
