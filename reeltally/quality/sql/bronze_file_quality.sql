-- The faults of each loaded file.
WITH marked AS (
    SELECT
        *,
        loaded_at::DATE - report_date AS delay,
        id IS NOT NULL AND loaded_at > min(loaded_at) OVER (PARTITION BY id) AS resent
    FROM bronze_revenue
)
SELECT
    source_file,
    count(*) AS row_count,
    count(*) FILTER (report_date IS NULL OR title IS NULL OR revenue IS NULL) AS incomplete_rows,
    count(*) - count(id) AS null_id_rows,
    count(*) FILTER (revenue < 0) AS negative_rows,
    count(*) FILTER (resent) AS resent_rows,
    count(id) - count(DISTINCT id) AS surplus_id_rows,
    count(*) FILTER (delay > 14) AS late_rows,
    max(delay)::INT AS max_delay_days,
    min(report_date) AS first_date,
    max(report_date) AS last_date
FROM marked
GROUP BY source_file
