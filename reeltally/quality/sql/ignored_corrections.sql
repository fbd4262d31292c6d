-- Later rows whose revenue none of their id's first rows has.
-- uses: reports
WITH firsts AS (
    SELECT id, loaded_at AS first_loaded_at, list(revenue) AS seen, max(revenue) AS first_revenue
    FROM reports
    GROUP BY id, loaded_at
    QUALIFY loaded_at = min(loaded_at) OVER (PARTITION BY id)
)
SELECT
    id, source_file, revenue, first_revenue,
    revenue::DECIMAL(38, 0) - first_revenue AS difference,
    (loaded_at::DATE - first_loaded_at::DATE)::INT AS days_later
FROM reports
JOIN firsts USING (id)
WHERE loaded_at > first_loaded_at AND NOT list_contains(seen, revenue)
