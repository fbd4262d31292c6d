-- The reports that occur under more than one id.
-- uses: reports
SELECT
    title_jk, revenue_date, revenue, theaters, distributor,
    count(DISTINCT id) AS ids,
    min(id) AS smallest_id,
    revenue::DECIMAL(38, 0) * (ids - 1) AS excess_revenue
FROM reports
GROUP BY title_jk, revenue_date, revenue, theaters, distributor
HAVING ids > 1
