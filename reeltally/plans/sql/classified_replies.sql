-- Each reply with the verdict that it has on its own.
-- uses: replies
WITH parsed AS (
    SELECT *, try_cast(body AS JSON) AS document FROM replies
)
SELECT
    *,
    CASE WHEN status IN (401, 403, 429) THEN 'stop'
         WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'fail'
         WHEN (document ->> 'Response') = 'True' THEN 'insert'
         WHEN json_type(document, '$.Error') = 'VARCHAR'
             AND regexp_matches(document ->> 'Error', 'limit|too many requests', 'i') THEN 'stop'
         ELSE 'skip' END AS own_verdict,
    document ->> 'imdbID' AS found_id
FROM parsed
