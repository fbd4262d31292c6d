-- The movie dimension after one build. Which row gets which key is open.
-- uses: movies, reports
SELECT
    row_number() OVER (ORDER BY imdb_id, title) AS movie_key,
    imdb_id,
    title,
    (SELECT min(distributor) FROM reports WHERE reports.title_jk = movies.title_jk) AS distributor,
    release_year, rated, released_date, runtime, genre, director, actors, language, country,
    metascore, imdb_rating, imdb_votes, box_office
FROM movies
