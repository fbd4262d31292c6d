-- The valid responses.
-- uses: movies_input
WITH parsed AS (
    SELECT trim(title, ' ') AS title, try_cast(response AS JSON) AS document, loaded_at
    FROM movies_input
)
SELECT *, upper(title) AS title_jk, document ->> '$.imdbID' AS imdb_id
FROM parsed
WHERE (document ->> '$.Response') = 'True' AND imdb_id IS NOT NULL
