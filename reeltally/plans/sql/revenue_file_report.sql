-- What one load does with each file.
-- uses: converted_records
WITH counted AS (
    SELECT
        file_name,
        etag,
        count(source_file) AS records_read,
        count(bad_field) AS rows_dropped
    FROM stage_files
    LEFT JOIN converted_records ON source_file = file_name
    GROUP BY ALL
)
SELECT
    file_name,
    CASE WHEN EXISTS (FROM load_history h WHERE h.file_name = c.file_name AND h.etag = c.etag)
             THEN 'skipped'
         WHEN records_read = 0 THEN 'empty'
         WHEN rows_dropped = records_read THEN 'failed'
         WHEN rows_dropped > 0 THEN 'partly_loaded'
         ELSE 'loaded' END AS status,
    file_name IN (SELECT file_name FROM load_history) AS seen_before,
    records_read,
    records_read - rows_dropped AS rows_loaded,
    rows_dropped
FROM counted c
