-- The rows of each id's earliest delivery, and all rows without an id.
-- uses: reports
SELECT * EXCLUDE (source_file)
FROM reports
QUALIFY id IS NULL OR loaded_at = min(loaded_at) OVER (PARTITION BY id)
