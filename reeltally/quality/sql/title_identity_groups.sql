-- Everything that each movie id can reach through shared title keys.
-- uses: responses
WITH RECURSIVE links AS (
    SELECT DISTINCT imdb_id, unnest([title_jk, upper(trim(document ->> 'Title', ' '))]) AS key
    FROM responses
),
reachable AS (
    SELECT DISTINCT imdb_id, imdb_id AS other FROM links
    UNION
    SELECT reachable.imdb_id, b.imdb_id
    FROM reachable
    JOIN links a ON a.imdb_id = other
    JOIN links b ON b.key = a.key
)
SELECT
    reachable.imdb_id,
    min(other) AS group_id,
    count(DISTINCT other) AS group_movies,
    count(DISTINCT key) AS group_titles
FROM reachable
JOIN links ON links.imdb_id = other
GROUP BY reachable.imdb_id
