-- The ranking after the second run beside that after the first.
-- uses: grown_facts
WITH totals AS (
    SELECT
        title, release_year, distributor, genre, director, imdb_rating,
        sum(revenue) AS total_revenue,
        sum(revenue) FILTER (run_no = 1) AS previous_total
    FROM grown_facts
    GROUP BY ALL
)
SELECT
    * EXCLUDE (previous_total),
    rank() OVER (ORDER BY total_revenue DESC) AS revenue_rank,
    previous_total,
    if(previous_total IS NULL, NULL, rank() OVER (ORDER BY previous_total DESC NULLS LAST))
        AS previous_rank
FROM totals
