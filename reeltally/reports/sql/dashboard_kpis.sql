-- The key figures of every choice. The mean rating is rounded half to even in whole numbers.
-- uses: choice_rows
WITH sums AS (
    SELECT
        choice,
        count(position) AS movies,
        coalesce(sum(total_revenue), 0) AS total_revenue,
        (sum(imdb_rating) * 100)::BIGINT AS hundredths,
        nullif(count(imdb_rating), 0) AS rated
    FROM (FROM choice_rows UNION ALL BY NAME SELECT 'All' AS choice)
    GROUP BY choice
),
divided AS (
    SELECT *, abs(hundredths) // rated AS whole, 2 * (abs(hundredths) % rated) AS twice_rest
    FROM sums
)
SELECT
    choice,
    movies,
    total_revenue,
    format('${:,}', total_revenue::HUGEINT) AS total_revenue_label,
    (sign(hundredths) * (whole + (twice_rest + whole % 2 > rated)::INT) * 0.01)::DECIMAL(4, 2)
        AS avg_imdb_rating
FROM divided
