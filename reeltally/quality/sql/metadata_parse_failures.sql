-- The texts whose typed silver column is null.
-- uses: movies, ratings
WITH unread AS (
    SELECT imdb_id, member, document ->> member AS raw_value
    FROM (
        SELECT
            *,
            unnest([
                if(released_date IS NULL, 'Released', NULL),
                if(metascore IS NULL, 'Metascore', NULL),
                if(imdb_rating IS NULL, 'imdbRating', NULL),
                if(imdb_votes IS NULL, 'imdbVotes', NULL),
                if(box_office IS NULL, 'BoxOffice', NULL)
            ]) AS member
        FROM movies
    )
    UNION ALL
    SELECT imdb_id, 'Ratings', rating_value_raw FROM ratings WHERE rating_score_100 IS NULL
)
SELECT
    member,
    raw_value,
    count(*) AS failures,
    count(DISTINCT imdb_id) AS movies,
    min(imdb_id) AS example_imdb_id
FROM unread
WHERE raw_value <> 'N/A'
GROUP BY member, raw_value
