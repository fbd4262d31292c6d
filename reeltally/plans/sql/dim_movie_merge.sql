-- The keys and distributors of the movie dimension after two runs.
-- uses: grown_dimension
SELECT movie_key, imdb_id, title, distributor, run_no FROM grown_dimension
