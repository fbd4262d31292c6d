-- The rows that the repair of one load's rejects adds to bronze revenue.
-- uses: converted_records
WITH mended AS (
    SELECT
        *,
        try_strptime(regexp_extract(f[2], '^\d\d?\.\d\d?\.\d{4}$'), '%d.%m.%Y')::DATE AS dotted,
        [
            try_cast(translate(
                regexp_extract(text, '^\$?(\d+|[1-9]\d?\d?(,\d{3})+)(\.\d+)?$'), '$,', ''
            ) AS DECIMAL(38, 0))
            FOR text IN [f[4], f[5]]
        ] AS numbers
    FROM converted_records
    WHERE bad_field IS NOT NULL AND fields_in_place
),
retyped AS (
    SELECT
        id,
        coalesce(report_date, dotted) AS report_date,
        title,
        coalesce(revenue, try_cast(numbers[1] AS DECIMAL(18, 0))) AS revenue,
        coalesce(theaters, try_cast(numbers[2] AS DECIMAL(10, 0))) AS theaters,
        distributor,
        source_file,
        f
    FROM mended
)
SELECT * EXCLUDE (f)
FROM retyped
WHERE (f[2] IS NULL OR report_date IS NOT NULL)
    AND (f[4] IS NULL OR revenue IS NOT NULL)
    AND (f[5] IS NULL OR theaters IS NOT NULL OR f[5] IN ('-', 'N/A', 'n/a'))
