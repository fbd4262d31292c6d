-- The first 25 movies of one distributor.
-- uses: choice_rows
SELECT * EXCLUDE (choice) FROM choice_rows WHERE choice = 'Quillmere Films' AND position <= 25
