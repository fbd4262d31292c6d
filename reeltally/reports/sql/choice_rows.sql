-- The ranking rows that each choice of the distributor filter covers, in display order.
-- uses: movie_ranking
WITH covered AS (
    SELECT 'All' AS choice, * FROM movie_ranking
    UNION ALL
    SELECT distributor, * FROM movie_ranking WHERE distributor <> 'All'
)
SELECT
    choice,
    (row_number() OVER (
        PARTITION BY choice
        ORDER BY revenue_rank, title, release_year, distributor, genre, director, imdb_rating
    ))::INT AS position,
    * EXCLUDE (choice)
FROM covered
