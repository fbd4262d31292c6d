-- The facts by role and person.
-- uses: facts
WITH roles AS (
    SELECT 'director' AS role, director AS names, imdb_id, revenue FROM facts
    UNION ALL
    SELECT 'actor', actors, imdb_id, revenue FROM facts
),
credits AS (
    SELECT role, person, imdb_id, sum(revenue) AS revenue
    FROM (
        SELECT *, unnest(list_distinct([trim(n, ' ') FOR n IN string_split(names, ',')])) AS person
        FROM roles
    )
    WHERE person NOT IN ('', 'N/A')
    GROUP BY ALL
)
SELECT
    role,
    person,
    sum(revenue) AS total_revenue,
    count(*) AS movies,
    first(imdb_id ORDER BY revenue DESC, imdb_id) AS top_imdb_id,
    rank() OVER (PARTITION BY role ORDER BY total_revenue DESC) AS role_rank
FROM credits
GROUP BY role, person
