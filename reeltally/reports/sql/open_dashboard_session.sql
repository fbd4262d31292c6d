-- What each choice of the filter covers in both views, before any run and after each of two.
-- uses: silver_revenue_merge, grown_movies, grown_facts
WITH totals AS (
    SELECT
        moment, title, release_year, distributor, genre, director, imdb_rating,
        sum(revenue) AS revenue
    FROM (SELECT *, unnest(range(run_no, 3)) AS moment FROM grown_facts)
    GROUP BY ALL
),
both_views AS (
    SELECT
        moment, distributor, revenue,
        rank() OVER (PARTITION BY moment ORDER BY revenue DESC) AS revenue_rank,
        false AS enriched
    FROM totals
    UNION ALL
    SELECT unnest(range(greatest(r.run_no, m.run_no), 3)), distributor, NULL, NULL, true
    FROM silver_revenue_merge r JOIN grown_movies m USING (title_jk)
),
choices AS (
    SELECT unnest([0, 1, 2]) AS moment, 0 AS position, 'All' AS choice
    UNION ALL
    SELECT moment, row_number() OVER (PARTITION BY moment ORDER BY distributor), distributor
    FROM (SELECT DISTINCT moment, distributor FROM totals WHERE distributor IS NOT NULL)
)
SELECT
    choices.moment::INT AS run_no,
    position,
    choice,
    count(revenue_rank) AS movies,
    coalesce(sum(revenue), 0) AS total_revenue,
    min(revenue_rank) AS best_rank,
    count(*) FILTER (enriched) AS enriched_rows
FROM choices
LEFT JOIN both_views ON both_views.moment = choices.moment AND choice IN ('All', distributor)
GROUP BY ALL
