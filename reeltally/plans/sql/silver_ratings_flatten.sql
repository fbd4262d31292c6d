-- The rows of silver ratings.
-- uses: ratings
SELECT * EXCLUDE (loaded_at) FROM ratings
