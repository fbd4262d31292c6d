-- The state of each table's merge key after one build.
-- uses: reports, responses, ratings, dim_movie_build, dim_date_build, facts
WITH keys AS (
    SELECT 'silver_revenue' AS table_name, [id] AS parts FROM reports
    UNION ALL SELECT 'silver_movies', [imdb_id] FROM responses
    UNION ALL SELECT 'silver_ratings', [imdb_id, rating_source] FROM ratings
    UNION ALL SELECT 'dim_movie', [imdb_id] FROM dim_movie_build
    UNION ALL SELECT 'dim_date', [date_key::VARCHAR] FROM dim_date_build
    UNION ALL SELECT 'fact_revenue', [revenue_id] FROM facts
),
counted AS (
    SELECT table_name, list_count(parts) = len(parts) AS filled, count(*) AS copies
    FROM keys
    GROUP BY table_name, parts
)
SELECT
    table_name,
    coalesce(sum(copies), 0)::BIGINT AS row_count,
    coalesce(sum(copies) FILTER (NOT filled), 0)::BIGINT AS null_key_rows,
    count(*) FILTER (filled) AS distinct_keys,
    count(*) FILTER (filled AND copies > 1) AS repeated_keys,
    coalesce(max(copies) FILTER (filled), 0) AS max_rows_per_key,
    null_key_rows = 0 AND repeated_keys = 0 AS passed
FROM unnest([
    'silver_revenue', 'silver_movies', 'silver_ratings', 'dim_movie', 'dim_date', 'fact_revenue'
]) AS layers (table_name)
LEFT JOIN counted USING (table_name)
GROUP BY table_name
