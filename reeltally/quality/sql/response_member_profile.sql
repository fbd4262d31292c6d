-- The top-level members of all responses that are JSON objects.
WITH objects AS (
    SELECT try_cast(response AS JSON) AS document, loaded_at
    FROM bronze_movies
    WHERE json_type(document) = 'OBJECT'
)
SELECT
    entry.key AS member,
    CASE WHEN entry.type = 'VARCHAR' THEN 'string'
         WHEN entry.type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(entry.type)
         ELSE 'number' END AS json_type,
    count(*) AS responses,
    count(*) FILTER ((entry.value ->> '$') = 'N/A') AS na_responses,
    min(loaded_at) AS first_seen_at,
    max(loaded_at) AS last_seen_at
FROM objects, json_each(document) AS entry
GROUP BY 1, 2
