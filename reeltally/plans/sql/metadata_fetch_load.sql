-- The answers that the first fetch run stores. The response is equal as JSON, not as text.
-- uses: first_fetch_replies as replies, classified_replies
SELECT title, found_id AS imdb_id, body AS response
FROM classified_replies
QUALIFY own_verdict = 'insert'
    AND NOT bool_or(own_verdict IN ('stop', 'fail')) OVER (ORDER BY title)
