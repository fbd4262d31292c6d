-- The smallest distributor of each title.
-- uses: reports
SELECT
    title_jk,
    chosen AS distributor,
    count(DISTINCT named) AS distributor_count,
    count(*) AS revenue_rows,
    count(*) FILTER (named = chosen) AS agreeing_rows
FROM (
    SELECT title_jk, distributor AS named, min(distributor) OVER (PARTITION BY title_jk) AS chosen
    FROM reports
)
GROUP BY title_jk, chosen
