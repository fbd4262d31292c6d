-- The rows that one load adds to bronze revenue.
-- uses: converted_records
SELECT id, report_date, title, revenue, theaters, distributor, source_file
FROM converted_records
WHERE bad_field IS NULL
