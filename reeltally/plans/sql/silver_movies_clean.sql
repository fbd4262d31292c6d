-- The rows of silver movies.
-- uses: movies
SELECT * EXCLUDE (document, loaded_at) FROM movies
