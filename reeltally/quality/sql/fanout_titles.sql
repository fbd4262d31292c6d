-- The titles that have more facts than reports.
-- uses: responses, reports, facts
WITH answered AS (
    SELECT title_jk, count(*) AS responses, count(DISTINCT imdb_id) AS imdb_ids
    FROM responses GROUP BY title_jk
),
reported AS (
    SELECT title_jk, count(*) AS revenue_rows, sum(revenue) AS reported_revenue
    FROM reports GROUP BY title_jk
),
counted AS (
    SELECT title_jk, count(*) AS fact_rows, sum(revenue) AS fact_revenue
    FROM facts GROUP BY title_jk
)
SELECT
    title_jk, responses, imdb_ids,
    fact_rows // revenue_rows AS multiplier,
    revenue_rows,
    reported_revenue,
    fact_revenue - reported_revenue AS excess_revenue
FROM answered
JOIN reported USING (title_jk)
JOIN counted USING (title_jk)
WHERE multiplier > 1
