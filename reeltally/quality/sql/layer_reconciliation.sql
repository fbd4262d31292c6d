-- Bronze rows by class and year, beside the facts of that year.
-- uses: responses, facts
WITH everything AS (
    SELECT
        report_date AS day,
        revenue,
        CASE WHEN report_date IS NULL OR title IS NULL OR revenue IS NULL THEN 'incomplete'
             WHEN upper(trim(title, ' ')) IN (SELECT title_jk FROM responses) THEN 'matched'
             ELSE 'unmatched' END AS class
    FROM bronze_revenue
    UNION ALL
    SELECT revenue_date, revenue, 'fact' FROM facts
)
SELECT
    year(day)::INT AS year,
    count(*) FILTER (class <> 'fact') AS bronze_rows,
    coalesce(sum(revenue) FILTER (class <> 'fact'), 0) AS bronze_revenue,
    count(*) FILTER (class = 'incomplete') AS incomplete_rows,
    coalesce(sum(revenue) FILTER (class = 'incomplete'), 0) AS incomplete_revenue,
    count(*) FILTER (class = 'unmatched') AS unmatched_rows,
    coalesce(sum(revenue) FILTER (class = 'unmatched'), 0) AS unmatched_revenue,
    count(*) FILTER (class = 'matched') AS matched_rows,
    coalesce(sum(revenue) FILTER (class = 'matched'), 0) AS matched_revenue,
    count(*) FILTER (class = 'fact') AS fact_rows,
    coalesce(sum(revenue) FILTER (class = 'fact'), 0) AS fact_revenue
FROM everything
GROUP BY 1
