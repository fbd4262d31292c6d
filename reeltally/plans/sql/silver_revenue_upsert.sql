-- The latest complete row of every report id.
-- uses: reports
SELECT
    * EXCLUDE (source_file, loaded_at),
    min(loaded_at) OVER (PARTITION BY id) AS first_loaded_at,
    loaded_at AS updated_at
FROM reports
WHERE id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY id
    ORDER BY loaded_at DESC, revenue DESC, revenue_date DESC, title DESC,
        theaters DESC NULLS LAST, distributor DESC NULLS LAST
)
