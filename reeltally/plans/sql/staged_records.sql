-- The non-empty records after the header of every listed file.
SELECT file_name, etag, record_no, record_text
FROM stage_records
JOIN stage_files USING (file_name)
QUALIFY record_no > min(record_no) OVER (PARTITION BY file_name) AND record_text <> ''
