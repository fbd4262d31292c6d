-- Revenue per week and distributor.
-- uses: reports
SELECT
    date_trunc('week', revenue_date)::DATE AS week_start,
    distributor,
    sum(revenue) AS total_revenue,
    count(*) AS reports,
    max(revenue) AS best_report,
    count(*) FILTER (loaded_at::DATE - revenue_date > 14) AS late_reports,
    coalesce(sum(revenue) FILTER (loaded_at::DATE - revenue_date > 14), 0) AS late_revenue
FROM reports
GROUP BY 1, 2
