-- Each title's revenue per date, and the days since its first date.
-- uses: reports
SELECT
    title_jk,
    revenue_date,
    sum(revenue) AS day_revenue,
    max(theaters) AS theaters,
    (revenue_date - min(revenue_date) OVER (PARTITION BY title_jk))::INT AS age
FROM reports
GROUP BY title_jk, revenue_date
