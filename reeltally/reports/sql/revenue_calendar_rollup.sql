-- The facts by month, quarter, year and overall.
-- uses: facts
WITH dated AS (
    SELECT
        *,
        year(revenue_date)::INT AS year,
        quarter(revenue_date)::INT AS quarter,
        month(revenue_date)::INT AS month
    FROM facts
)
SELECT
    CASE grouping(year, quarter, month)
        WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'all' END AS level,
    year, quarter, month,
    sum(revenue) AS total_revenue,
    count(*) AS fact_rows,
    count(DISTINCT imdb_id) AS movies,
    count(DISTINCT revenue_date) AS days,
    avg(theaters) AS avg_theaters
FROM dated
GROUP BY ROLLUP (year, quarter, month)
HAVING count(*) > 0
