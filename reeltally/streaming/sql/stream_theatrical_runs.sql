-- Each title's reports, cut wherever more than 28 days lie between two of them.
-- uses: reports
WITH gaps AS (
    SELECT
        *,
        revenue_date - lag(revenue_date) OVER (PARTITION BY title_jk ORDER BY revenue_date) AS gap
    FROM reports
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 28) OVER (PARTITION BY title_jk ORDER BY revenue_date) AS run
    FROM gaps
)
SELECT
    title_jk,
    min(revenue_date) AS first_date,
    max(revenue_date) AS last_date,
    sum(revenue) AS total_revenue,
    count(*) AS reports,
    max(theaters) AS max_theaters
FROM numbered
GROUP BY title_jk, run
