-- Each report with the scores of its movie that were known when its day began.
-- uses: reports, responses, dim_movie_history
SELECT
    id, revenue_date, links.imdb_id, revenue,
    version, metascore, imdb_rating, imdb_votes, box_office
FROM reports
JOIN (SELECT DISTINCT title_jk, imdb_id FROM responses) links USING (title_jk)
LEFT JOIN dim_movie_history history
    ON history.imdb_id = links.imdb_id
    AND valid_from <= revenue_date
    AND coalesce(valid_to, 'infinity') > revenue_date
