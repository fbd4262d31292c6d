-- The rows of silver revenue.
-- uses: reports
SELECT * EXCLUDE (source_file, loaded_at) FROM reports
