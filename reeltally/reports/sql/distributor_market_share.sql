-- The facts by year and distributor.
-- uses: facts
WITH years AS (
    SELECT
        year(revenue_date)::INT AS year,
        distributor,
        sum(revenue) AS total_revenue,
        count(DISTINCT imdb_id) AS movies
    FROM facts
    GROUP BY ALL
)
SELECT
    y.*,
    y.total_revenue::DOUBLE / nullif(sum(y.total_revenue) OVER (PARTITION BY y.year), 0)
        AS market_share,
    rank() OVER (PARTITION BY y.year ORDER BY y.total_revenue DESC) AS year_rank,
    before.total_revenue AS previous_revenue
FROM years y
LEFT JOIN years before
    ON before.year = y.year - 1 AND before.distributor IS NOT DISTINCT FROM y.distributor
