-- The stored facts after two runs.
-- uses: grown_facts
SELECT
    revenue_id,
    strftime(revenue_date, '%Y%m%d')::INT AS date_key,
    imdb_id, title, revenue, theaters, run_no
FROM grown_facts
