-- Silver ratings after a run on the rows loaded before 2022 and a run on all rows.
-- uses: ratings
WITH first_run AS (FROM ratings WHERE loaded_at < '2022-01-01')
SELECT * EXCLUDE (loaded_at), 1 AS run_no FROM first_run
UNION ALL
SELECT * EXCLUDE (loaded_at), 2 FROM ratings ANTI JOIN first_run USING (imdb_id, rating_source)
