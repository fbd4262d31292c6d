-- Every report beside every valid response for its title.
-- uses: reports, responses
SELECT
    id, revenue_date, title_jk, revenue, imdb_id,
    greatest(reports.loaded_at, responses.loaded_at) AS ready_at,
    responses.loaded_at > reports.loaded_at AS waited
FROM reports
JOIN responses USING (title_jk)
