-- The ranking view after one build.
-- uses: facts
WITH figures AS (
    SELECT
        title, release_year, distributor, genre, director, imdb_rating,
        sum(revenue) AS total_revenue,
        avg(revenue) AS avg_daily_revenue,
        max(revenue) AS best_daily_revenue,
        count(DISTINCT revenue_date) AS days_in_data,
        avg(theaters) AS avg_theaters
    FROM facts
    GROUP BY ALL
)
SELECT rank() OVER (ORDER BY total_revenue DESC) AS revenue_rank, * FROM figures
