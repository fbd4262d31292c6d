-- The stored facts after one build. The values of the movie keys are open.
-- uses: facts
SELECT
    revenue_id,
    strftime(revenue_date, '%Y%m%d')::INT AS date_key,
    movie_key, imdb_id, title, revenue, theaters
FROM facts
