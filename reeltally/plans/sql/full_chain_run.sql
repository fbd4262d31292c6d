-- The ranking after one run of the whole chain, which a failed fetch leaves empty.
-- uses: revenue_after_load as revenue_input, movies_after_fetch as movies_input, movie_ranking
SELECT *
FROM movie_ranking
WHERE 'fail' IS DISTINCT FROM (
    SELECT arg_min(own_verdict, title) FROM classified_replies WHERE own_verdict IN ('stop', 'fail')
)
