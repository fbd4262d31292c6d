-- The ten top movies of each year.
-- uses: facts
WITH years AS (
    SELECT
        year(revenue_date)::INT AS year,
        imdb_id,
        min(title) AS title,
        sum(revenue) AS year_revenue,
        count(DISTINCT revenue_date) AS days_in_data
    FROM facts
    GROUP BY ALL
)
SELECT
    year, imdb_id, title,
    rank() OVER (PARTITION BY year ORDER BY year_revenue DESC) AS year_rank,
    year_revenue,
    days_in_data,
    year_revenue::DOUBLE / nullif(sum(year_revenue) OVER (PARTITION BY year), 0) AS year_share
FROM years
QUALIFY year_rank <= 10
