-- The missing days between two reports of a title that are at most 28 days apart.
-- uses: reports
WITH days AS (SELECT DISTINCT title_jk, revenue_date FROM reports)
SELECT
    earlier.title_jk,
    earlier.revenue_date + 1 AS first_missing_date,
    later.revenue_date - 1 AS last_missing_date,
    (later.revenue_date - earlier.revenue_date - 1)::INT AS missing_days
FROM days earlier
ASOF JOIN days later
    ON earlier.title_jk = later.title_jk AND earlier.revenue_date < later.revenue_date
WHERE missing_days BETWEEN 1 AND 27
