-- Scores against revenue, per source.
-- uses: movie_scores, facts
WITH earners AS (
    SELECT imdb_id, sum(revenue)::DOUBLE AS earned FROM facts GROUP BY imdb_id HAVING earned > 0
)
SELECT
    rating_source,
    count(*) AS movies,
    avg(score) AS avg_score,
    median(earned) AS median_revenue,
    CASE WHEN count(*) >= 3 AND count(DISTINCT score) > 1 AND count(DISTINCT earned) > 1
         THEN corr(score, ln(earned)) END AS correlation
FROM movie_scores
JOIN earners USING (imdb_id)
GROUP BY rating_source
