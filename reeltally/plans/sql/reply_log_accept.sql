-- The verdict of every logged call.
-- uses: logged_verdicts
SELECT call_id, run_id, title, verdict, if(verdict = 'insert', found_id, NULL) AS imdb_id
FROM logged_verdicts
