-- Box office totals against reported revenue.
-- uses: movies, reports
WITH claimed AS (SELECT imdb_id, max(box_office) AS box_office FROM movies GROUP BY imdb_id),
reported AS (
    SELECT imdb_id, sum(revenue) AS reported_revenue
    FROM reports
    JOIN (SELECT DISTINCT imdb_id, title_jk FROM movies) USING (title_jk)
    GROUP BY imdb_id
)
SELECT
    *,
    if(box_office > 0, reported_revenue::DOUBLE / box_office, NULL) AS coverage,
    CASE WHEN coverage IS NULL THEN 'unknown'
         WHEN 5 * reported_revenue < 4 * box_office THEN 'under'
         WHEN 5 * reported_revenue > 6 * box_office THEN 'over'
         ELSE 'agrees' END AS verdict
FROM claimed
LEFT JOIN reported USING (imdb_id)
