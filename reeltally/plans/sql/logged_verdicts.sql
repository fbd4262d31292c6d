-- Each logged call with its verdict within its run.
-- uses: classified_replies
SELECT
    *,
    if(bool_or(own_verdict IN ('stop', 'fail')) OVER earlier, 'unreached', own_verdict) AS verdict
FROM classified_replies
WINDOW earlier AS (
    PARTITION BY run_id ORDER BY call_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
