-- Silver revenue after a run on the rows loaded before 2022 and a run on all rows.
-- uses: reports
WITH first_run AS (FROM reports WHERE loaded_at < '2022-01-01')
SELECT * EXCLUDE (source_file, loaded_at), 1 AS run_no FROM first_run
UNION ALL
SELECT * EXCLUDE (source_file, loaded_at), 2 FROM reports ANTI JOIN first_run USING (id)
