-- Every single fact of one build, beside its movie dimension row.
-- uses: reports, responses, dim_movie_build
SELECT reports.id AS revenue_id, revenue_date, revenue, theaters, title_jk, dim_movie_build.*
FROM reports
JOIN responses USING (title_jk)
JOIN dim_movie_build USING (imdb_id)
