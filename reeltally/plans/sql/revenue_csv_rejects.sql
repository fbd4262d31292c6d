-- The records that one load sets aside.
-- uses: converted_records
SELECT
    source_file,
    id,
    CASE bad_field WHEN 2 THEN 'report_date' WHEN 4 THEN 'revenue' ELSE 'theaters' END
        AS bad_column,
    f[bad_field] AS bad_value
FROM converted_records
WHERE bad_field IS NOT NULL
