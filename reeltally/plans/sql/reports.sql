-- The complete revenue rows, cleaned, with where and when they were loaded.
-- uses: revenue_input
SELECT
    id,
    report_date AS revenue_date,
    trim(title, ' ') AS title,
    upper(trim(title, ' ')) AS title_jk,
    revenue,
    theaters,
    trim(distributor, ' ') AS distributor,
    source_file,
    loaded_at
FROM revenue_input
WHERE COLUMNS(['report_date', 'title', 'revenue']) IS NOT NULL
