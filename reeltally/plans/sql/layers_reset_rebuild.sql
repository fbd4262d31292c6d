-- The size of each silver and gold table after two runs, and after one build from empty.
-- uses: silver_revenue_merge, grown_movies, silver_ratings_merge, grown_dimension, grown_facts
-- uses: reports, responses, ratings, dim_movie_build, dim_date_build, facts
WITH grown_dates AS (
    SELECT DISTINCT revenue_date FROM silver_revenue_merge SEMI JOIN grown_movies USING (title_jk)
),
sizes (table_name, rows_before, rows_rebuilt) AS (
    SELECT 'silver_revenue', count(*), (SELECT count(*) FROM reports) FROM silver_revenue_merge
    UNION ALL
    SELECT 'silver_movies', count(*), (SELECT count(*) FROM responses) FROM grown_movies
    UNION ALL
    SELECT 'silver_ratings', count(*), (SELECT count(*) FROM ratings) FROM silver_ratings_merge
    UNION ALL
    SELECT 'dim_movie', count(*), (SELECT count(*) FROM dim_movie_build) FROM grown_dimension
    UNION ALL
    SELECT 'dim_date', count(*), (SELECT count(*) FROM dim_date_build) FROM grown_dates
    UNION ALL
    SELECT 'fact_revenue', count(*), (SELECT count(*) FROM facts) FROM grown_facts
)
SELECT table_name, rows_before, 0::BIGINT AS rows_after_reset, rows_rebuilt FROM sizes
