-- The main columns of silver movies after two runs.
-- uses: grown_movies
SELECT
    imdb_id, title, title_jk, released_date, metascore, imdb_rating, imdb_votes, box_office, run_no
FROM grown_movies
