-- The spellings whose title key has no stored answer.
-- uses: revenue_input
SELECT title
FROM revenue_input
WHERE upper(trim(title, ' ')) NOT IN (SELECT upper(trim(title, ' ')) FROM bronze_movies)
GROUP BY title
HAVING title IS NOT NULL
