-- The dashboard's opening page.
-- uses: choice_rows, dashboard_kpis
SELECT
    r.* EXCLUDE (choice),
    k.movies AS kpi_movies,
    k.total_revenue AS kpi_total_revenue,
    k.avg_imdb_rating AS kpi_avg_rating
FROM choice_rows r
JOIN dashboard_kpis k ON k.choice = r.choice
WHERE r.choice = 'All' AND position <= 10
