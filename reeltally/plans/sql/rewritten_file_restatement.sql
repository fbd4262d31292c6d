-- Each movie's facts before and after the rewritten files have replaced their earlier rows.
-- uses: revenue_csv_load, responses
WITH rewritten AS (
    SELECT file_name AS source_file
    FROM stage_files ANTI JOIN load_history USING (file_name, etag)
    WHERE file_name IN (SELECT file_name FROM load_history)
),
both_moments AS (
    SELECT false AS restated, * FROM bronze_revenue
    UNION ALL BY NAME
    SELECT true AS restated, * FROM bronze_revenue ANTI JOIN rewritten USING (source_file)
    UNION ALL BY NAME
    SELECT true AS restated, * FROM revenue_csv_load SEMI JOIN rewritten USING (source_file)
)
SELECT
    imdb_id,
    count(*) FILTER (NOT restated) AS facts_before,
    count(*) FILTER (restated) AS facts_after,
    coalesce(sum(revenue) FILTER (NOT restated), 0) AS revenue_before,
    coalesce(sum(revenue) FILTER (restated), 0) AS revenue_after
FROM both_moments
JOIN responses matched ON matched.title_jk = upper(trim(both_moments.title, ' '))
JOIN responses same_movie USING (imdb_id)
WHERE report_date IS NOT NULL AND revenue IS NOT NULL
GROUP BY imdb_id
