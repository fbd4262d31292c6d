-- The enriched view after one build.
-- uses: silver_revenue_clean, silver_movies_clean
SELECT r.*, m.imdb_id, m.* EXCLUDE (title, title_jk, imdb_id, dvd, production, website)
FROM silver_revenue_clean r
JOIN silver_movies_clean m USING (title_jk)
