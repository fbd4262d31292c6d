-- The title keys without a valid response.
-- uses: responses
WITH complete AS (
    SELECT *, upper(trim(title, ' ')) AS title_jk
    FROM bronze_revenue
    WHERE COLUMNS(['report_date', 'title', 'revenue']) IS NOT NULL
)
SELECT
    title_jk,
    if(title_jk IN (SELECT upper(trim(title, ' ')) FROM bronze_movies),
       'invalid_response', 'not_stored') AS reason,
    count(*) AS revenue_rows,
    sum(revenue) AS total_revenue,
    count(DISTINCT title) AS spellings,
    min(report_date) AS first_date,
    max(report_date) AS last_date,
    rank() OVER (ORDER BY total_revenue DESC) AS priority
FROM complete
ANTI JOIN responses USING (title_jk)
GROUP BY title_jk
