-- The ranking with every report counted once.
-- uses: silver_revenue_upsert, responses
WITH owners AS (
    SELECT title_jk, first(imdb_id ORDER BY loaded_at, imdb_id) AS imdb_id
    FROM responses
    GROUP BY title_jk
)
SELECT
    imdb_id,
    min(title_jk) AS title_jk,
    sum(revenue) AS total_revenue,
    count(*) AS reports,
    count(DISTINCT revenue_date) AS days_in_data,
    rank() OVER (ORDER BY total_revenue DESC) AS revenue_rank
FROM silver_revenue_upsert
JOIN owners USING (title_jk)
GROUP BY imdb_id
