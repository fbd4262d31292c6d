-- The facts by year and day of the week.
-- uses: facts
WITH weekdays AS (
    SELECT
        year(revenue_date)::INT AS year,
        dayofweek(revenue_date)::INT AS day_of_week,
        strftime(revenue_date, '%a') AS day_name,
        sum(revenue) AS total_revenue,
        count(DISTINCT revenue_date) AS days,
        (sum(revenue) FILTER (theaters > 0))::DOUBLE / sum(theaters) FILTER (theaters > 0)
            AS revenue_per_theater
    FROM facts
    GROUP BY 1, 2, 3
)
SELECT
    * EXCLUDE (revenue_per_theater),
    total_revenue::DOUBLE / days AS revenue_per_day,
    total_revenue::DOUBLE / nullif(sum(total_revenue) OVER (PARTITION BY year), 0) AS year_share,
    revenue_per_theater
FROM weekdays
