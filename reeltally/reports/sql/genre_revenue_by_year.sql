-- The facts by year and single genre.
-- uses: facts
WITH listed AS (
    SELECT
        *,
        list_distinct(
            [trim(g, ' ') FOR g IN string_split(genre, ',') IF trim(g, ' ') NOT IN ('', 'N/A')]
        ) AS entries,
        if(len(entries) > 0, entries, ['Unknown']) AS genres
    FROM facts
)
SELECT
    year(revenue_date)::INT AS year,
    single AS genre,
    sum(revenue) AS total_revenue,
    fsum(revenue::DOUBLE / len(genres)) AS shared_revenue,
    count(DISTINCT imdb_id) AS movies
FROM (SELECT *, unnest(genres) AS single FROM listed)
GROUP BY 1, 2
