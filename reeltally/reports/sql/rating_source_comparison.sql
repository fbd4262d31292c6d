-- Each two sources on their common movies.
-- uses: movie_scores
SELECT
    a.rating_source AS source_a,
    b.rating_source AS source_b,
    count(*) AS movies,
    avg(a.score) AS avg_score_a,
    avg(b.score) AS avg_score_b,
    avg(abs(a.score - b.score)) AS avg_gap,
    count(*) FILTER (a.score > b.score) AS a_higher,
    count(*) FILTER (abs(a.score - b.score) >= 30) AS disputed
FROM movie_scores a
JOIN movie_scores b ON a.imdb_id = b.imdb_id AND a.rating_source < b.rating_source
GROUP BY ALL
