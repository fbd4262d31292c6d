-- The stream ends at the ranking of one build over everything.
-- uses: movie_ranking
SELECT * FROM movie_ranking
