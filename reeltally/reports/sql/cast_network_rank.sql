-- Twenty iterations of PageRank over every single link between two actors.
-- uses: movies
WITH RECURSIVE casts AS (
    SELECT DISTINCT imdb_id, trim(name, ' ') AS actor
    FROM (SELECT imdb_id, unnest(string_split(actors, ',')) AS name FROM movies)
    WHERE actor NOT IN ('', 'N/A')
),
links AS (
    SELECT
        a.actor,
        b.actor AS co_star,
        count(*) / sum(count(*)) OVER (PARTITION BY a.actor) AS share
    FROM casts a
    JOIN casts b ON a.imdb_id = b.imdb_id AND a.actor <> b.actor
    GROUP BY a.actor, b.actor
),
actors AS (SELECT actor, count(*) AS co_stars, count(*) OVER () AS n FROM links GROUP BY actor),
scores AS (
    SELECT actor, n, 0 AS iteration, 1 / n AS score FROM actors
    UNION ALL
    SELECT co_star, n, iteration + 1, 0.15::DOUBLE / n + 0.85 * sum(score * share)
    FROM scores
    JOIN links USING (actor)
    WHERE iteration < 20
    GROUP BY co_star, n, iteration
)
SELECT actor, co_stars, score FROM scores JOIN actors USING (actor) WHERE iteration = 20
