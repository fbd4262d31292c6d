-- The logged calls whose answer is stored.
-- uses: reply_log_accept
SELECT call_id, run_id, title, imdb_id FROM reply_log_accept WHERE verdict = 'insert'
