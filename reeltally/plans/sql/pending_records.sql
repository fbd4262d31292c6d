-- The records of the file versions that weren't loaded before.
-- uses: staged_records
SELECT * FROM staged_records ANTI JOIN load_history USING (file_name, etag)
