-- The choices of the distributor filter.
-- uses: movie_ranking
SELECT 0::BIGINT AS position, 'All' AS choice
UNION ALL
SELECT row_number() OVER (ORDER BY distributor), distributor
FROM (SELECT DISTINCT distributor FROM movie_ranking WHERE distributor IS NOT NULL)
