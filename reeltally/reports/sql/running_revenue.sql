-- Each title's days with running figures.
-- uses: title_days
SELECT
    title_jk,
    revenue_date,
    day_revenue,
    sum(day_revenue) OVER (PARTITION BY title_jk ORDER BY age) AS running_total,
    sum(day_revenue) OVER (PARTITION BY title_jk ORDER BY age RANGE 6 PRECEDING) AS last_7_days,
    age + 1 AS day_no,
    rank() OVER (PARTITION BY revenue_date ORDER BY day_revenue DESC) AS day_rank
FROM title_days
