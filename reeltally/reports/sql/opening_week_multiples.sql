-- Each title's first two weeks against its total.
-- uses: title_days
SELECT
    title_jk,
    min(revenue_date) AS opening_date,
    sum(day_revenue) FILTER (age <= 6) AS opening_revenue,
    coalesce(sum(day_revenue) FILTER (age BETWEEN 7 AND 13), 0) AS second_week_revenue,
    sum(day_revenue) AS total_revenue,
    max(theaters) FILTER (age <= 6) AS opening_theaters,
    if(opening_revenue > 0, second_week_revenue::DOUBLE / opening_revenue, NULL)
        AS second_week_hold,
    if(opening_revenue > 0, total_revenue::DOUBLE / opening_revenue, NULL) AS multiple,
    first(revenue_date ORDER BY day_revenue DESC, revenue_date) AS best_date
FROM title_days
GROUP BY title_jk
