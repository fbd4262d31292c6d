-- The first 50 movies of every choice.
-- uses: choice_rows
SELECT * FROM choice_rows WHERE position <= 50
