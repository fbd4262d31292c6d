-- One row per rating of a valid response, with its load time.
-- uses: responses
WITH entries AS (
    SELECT
        imdb_id,
        document ->> 'Title' AS title,
        unnest(json_extract(document, '$.Ratings[*]') || json_extract(document, '$.Ratings.*'))
            AS entry,
        loaded_at
    FROM responses
),
units AS (
    SELECT
        *,
        entry ->> '$.Value' AS raw,
        coalesce(nullif(regexp_extract(raw, '/100?$'), ''), '%') AS unit,
        regexp_extract(replace(raw, unit, ''), '^ *([+-]?(\d+\.?\d*|\.\d+)) *$', 1) AS digits
    FROM entries
)
SELECT
    imdb_id,
    title,
    entry ->> '$.Source' AS rating_source,
    raw AS rating_value_raw,
    try_cast(try_cast(digits AS DECIMAL(20, 2)) * if(unit = '/10', 10, 1) AS DECIMAL(5, 2))
        AS rating_score_100,
    loaded_at
FROM units
