-- The latest scores of every movie. Which movie gets which key is open.
-- uses: movies
SELECT
    imdb_id,
    dense_rank() OVER (ORDER BY imdb_id) AS movie_key,
    title, metascore, imdb_rating, imdb_votes, box_office,
    min(loaded_at) OVER (PARTITION BY imdb_id) AS gold_loaded_at,
    loaded_at AS gold_updated_at
FROM movies
QUALIFY 1 = row_number() OVER (
    PARTITION BY imdb_id
    ORDER BY loaded_at DESC, imdb_votes DESC NULLS LAST, imdb_rating DESC NULLS LAST,
        metascore DESC NULLS LAST, box_office DESC NULLS LAST, title DESC
)
