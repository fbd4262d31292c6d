-- Silver movies after a run on the rows loaded before 2022 and a run on all rows.
-- uses: movies
WITH first_run AS (FROM movies WHERE loaded_at < '2022-01-01')
SELECT *, 1 AS run_no FROM first_run
UNION ALL
SELECT *, 2 FROM movies ANTI JOIN first_run USING (imdb_id)
