-- The counts and the outcome of every logged run.
-- uses: logged_verdicts
SELECT
    run_id,
    count(*) FILTER (verdict = 'insert') AS inserted,
    count(*) FILTER (verdict = 'skip') AS skipped,
    count(*) FILTER (verdict = 'unreached') AS unreached,
    coalesce(max(CASE WHEN verdict = 'fail' THEN 'failed'
                      WHEN verdict = 'stop' AND status IN (401, 403, 429) THEN 'refused'
                      WHEN verdict = 'stop' THEN 'limit_reached' END), 'completed') AS outcome,
    max(call_id) FILTER (verdict IN ('stop', 'fail')) AS end_call_id,
    max(status) FILTER (verdict IN ('stop', 'fail')) AS end_status
FROM logged_verdicts
GROUP BY run_id
