-- Every single fact after two runs, beside its movie dimension row.
-- uses: silver_revenue_merge, grown_movies, grown_dimension
WITH candidates AS (
    SELECT
        r.id AS revenue_id, r.revenue_date, r.revenue, r.theaters,
        d.imdb_id, d.title, d.release_year, d.distributor, d.genre, d.director, d.imdb_rating,
        greatest(r.run_no, m.run_no, d.run_no) AS possible_from
    FROM silver_revenue_merge r
    JOIN grown_movies m USING (title_jk)
    JOIN grown_dimension d USING (imdb_id)
),
first_run AS (FROM candidates WHERE possible_from = 1)
SELECT *, 1 AS run_no FROM first_run
UNION ALL
SELECT *, 2 FROM candidates ANTI JOIN first_run USING (revenue_id)
