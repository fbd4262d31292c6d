-- Matches with an implausible date or another title.
-- uses: movies, reports
WITH pairs AS (
    SELECT
        title_jk,
        imdb_id,
        min(revenue_date) AS opening_date,
        min(released_date) AS released_date,
        bool_or(upper(trim(document ->> 'Title', ' ')) <> title_jk) IS TRUE AS title_mismatch
    FROM movies
    JOIN reports USING (title_jk)
    GROUP BY title_jk, imdb_id
)
SELECT
    * EXCLUDE (title_mismatch),
    (opening_date - released_date)::INT AS gap_days,
    (gap_days NOT BETWEEN -365 AND 365) IS TRUE AS date_mismatch,
    title_mismatch
FROM pairs
WHERE date_mismatch OR title_mismatch
