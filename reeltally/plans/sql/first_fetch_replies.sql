-- What the service answers in the first fetch run.
-- uses: missing_titles
SELECT title, status, body
FROM service_replies
SEMI JOIN missing_titles USING (title)
WHERE from_run <= 1
QUALIFY from_run = max(from_run) OVER (PARTITION BY title)
