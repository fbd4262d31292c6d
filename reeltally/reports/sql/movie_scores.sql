-- Each movie's greatest score from each source.
-- uses: ratings
SELECT imdb_id, rating_source, max(rating_score_100) AS score
FROM ratings
WHERE rating_source IS NOT NULL AND rating_score_100 IS NOT NULL
GROUP BY ALL
