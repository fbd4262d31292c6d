-- The weekly top ten.
-- uses: reports
WITH weeks AS (
    SELECT
        date_trunc('week', revenue_date)::DATE AS week_start,
        title_jk,
        sum(revenue) AS week_revenue
    FROM reports
    GROUP BY ALL
),
ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY week_start ORDER BY week_revenue DESC) AS week_rank,
        count(*) OVER (PARTITION BY title_jk ORDER BY week_start) AS weeks_reported
    FROM weeks
)
SELECT
    w.week_start, w.title_jk, w.week_rank, w.week_revenue,
    before.week_rank AS previous_rank,
    before.week_revenue AS previous_revenue,
    w.weeks_reported
FROM ranked w
LEFT JOIN ranked before ON before.title_jk = w.title_jk AND before.week_start = w.week_start - 7
WHERE w.week_rank <= 10
