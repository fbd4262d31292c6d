-- Every fact, and every report without metadata.
-- uses: reports, responses
SELECT
    if(matched.imdb_id IS NULL, 'parked', 'fact') AS status,
    id AS revenue_id,
    strftime(revenue_date, '%Y%m%d')::INT AS date_key,
    reports.title_jk,
    matched.imdb_id,
    revenue,
    theaters
FROM reports
LEFT JOIN responses matched ON matched.title_jk = reports.title_jk
LEFT JOIN responses same_movie ON same_movie.imdb_id = matched.imdb_id
