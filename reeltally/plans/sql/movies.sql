-- The valid responses as typed columns, with their load time.
-- uses: responses
WITH numbers AS (
    SELECT
        *,
        [regexp_extract(text, '^ *([+-]?(\d+\.?\d*|\.\d+)) *$', 1) FOR text IN [
            document ->> 'Metascore',
            document ->> 'imdbRating',
            translate(document ->> 'imdbVotes', ',', ''),
            translate(document ->> 'BoxOffice', '$,', '')
        ]] AS digits
    FROM responses
)
SELECT
    title,
    title_jk,
    document ->> 'Year' AS release_year,
    document ->> 'Rated' AS rated,
    try_strptime(regexp_extract(document ->> 'Released', '^\d\d? [A-Za-z]{3} \d{4}$'),
                 '%d %b %Y')::DATE AS released_date,
    document ->> 'Runtime' AS runtime,
    document ->> 'Genre' AS genre,
    document ->> 'Director' AS director,
    document ->> 'Writer' AS writer,
    document ->> 'Actors' AS actors,
    document ->> 'Plot' AS plot,
    document ->> 'Language' AS language,
    document ->> 'Country' AS country,
    document ->> 'Awards' AS awards,
    document ->> 'Poster' AS poster_url,
    try_cast(digits[1] AS DECIMAL(38, 0)) AS metascore,
    try_cast(try_cast(digits[2] AS DECIMAL(38, 1)) AS DECIMAL(3, 1)) AS imdb_rating,
    try_cast(digits[3] AS DECIMAL(38, 0)) AS imdb_votes,
    imdb_id,
    document ->> 'Type' AS type,
    document ->> 'DVD' AS dvd,
    document ->> 'BoxOffice' AS box_office_raw,
    try_cast(digits[4] AS DECIMAL(38, 0)) AS box_office,
    document ->> 'Production' AS production,
    document ->> 'Website' AS website,
    document ->> 'Response' AS api_response,
    document,
    loaded_at
FROM numbers
