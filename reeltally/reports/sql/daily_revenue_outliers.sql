-- The days that are far from the median of their neighbours.
-- uses: title_days
SELECT
    d.title_jk,
    d.revenue_date,
    d.day_revenue,
    median(n.day_revenue::DOUBLE) AS usual_revenue,
    count(*)::INT AS neighbour_days,
    CASE WHEN d.day_revenue > 10 * usual_revenue THEN 'high'
         WHEN 10 * d.day_revenue < usual_revenue THEN 'low' END AS direction
FROM title_days d
JOIN title_days n ON n.title_jk = d.title_jk AND abs(n.age - d.age) BETWEEN 1 AND 7
GROUP BY d.title_jk, d.revenue_date, d.day_revenue
HAVING neighbour_days >= 4 AND usual_revenue > 0 AND direction IS NOT NULL
