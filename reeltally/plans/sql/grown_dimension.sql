-- The movie dimension after two runs. A row knows only the reports stored by its own run.
-- uses: grown_movies, silver_revenue_merge
SELECT
    row_number() OVER (ORDER BY run_no, imdb_id, title) AS movie_key,
    *,
    (
        SELECT min(distributor) FROM silver_revenue_merge r
        WHERE r.title_jk = m.title_jk AND r.run_no <= m.run_no
    ) AS distributor
FROM grown_movies m
