-- The validity periods of every movie's scores.
-- uses: movies
WITH observed AS (
    SELECT imdb_id, loaded_at, metascore, imdb_rating, imdb_votes, box_office
    FROM movies
    QUALIFY 1 = row_number() OVER (
        PARTITION BY imdb_id, loaded_at
        ORDER BY imdb_votes DESC NULLS LAST, imdb_rating DESC NULLS LAST,
            metascore DESC NULLS LAST, box_office DESC NULLS LAST
    )
),
changes AS (
    SELECT *, (metascore, imdb_rating, imdb_votes, box_office)::VARCHAR AS figures
    FROM observed
    QUALIFY figures IS DISTINCT FROM lag(figures) OVER (PARTITION BY imdb_id ORDER BY loaded_at)
)
SELECT
    imdb_id,
    (row_number() OVER in_time)::INT AS version,
    metascore, imdb_rating, imdb_votes, box_office,
    loaded_at AS valid_from,
    lead(loaded_at) OVER in_time AS valid_to,
    valid_to IS NULL AS is_current
FROM changes
WINDOW in_time AS (PARTITION BY imdb_id ORDER BY loaded_at)
