-- Every fact with its release, and every report that is still without metadata.
-- uses: reports, responses
WITH stored AS (
    SELECT title_jk, imdb_id, (sign(year(loaded_at) - 2022) + 1)::INT AS delivery
    FROM responses
    QUALIFY delivery = min(delivery) OVER (PARTITION BY imdb_id)
),
earliest AS (FROM stored QUALIFY delivery = min(delivery) OVER (PARTITION BY title_jk))
SELECT
    if(earliest.imdb_id IS NULL, 'parked', 'fact') AS status,
    id AS revenue_id,
    strftime(revenue_date, '%Y%m%d')::INT AS date_key,
    reports.title_jk,
    earliest.imdb_id,
    revenue,
    theaters,
    earliest.delivery AS release_no
FROM reports
LEFT JOIN earliest ON earliest.title_jk = reports.title_jk
LEFT JOIN stored ON stored.imdb_id = earliest.imdb_id
