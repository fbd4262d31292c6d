-- Each pending record with its fields as text and typed, and the first field that fails.
-- uses: pending_records
WITH tokens AS (
    SELECT
        file_name AS source_file,
        record_no,
        regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS tokens
    FROM pending_records
),
unquoted AS (
    SELECT *, [if(t LIKE '"%"', replace(t[2:-2], '""', '"'), t) FOR t IN tokens] AS words
    FROM tokens
),
fields AS (
    SELECT *, [if(w IN ('', 'NULL', 'null'), NULL, w) FOR w IN words] AS f FROM unquoted
),
typed AS (
    SELECT
        source_file,
        record_no,
        f,
        coalesce(words[7], '') = '' AND NOT coalesce(
            regexp_full_match(f[4], '\$?\d{1,3}')
                AND regexp_full_match(concat_ws(',', f[5], f[6]), '\d{3}(\.\d+)?(,[\d.]+)?'),
            false
        ) AS fields_in_place,
        f[1] AS id,
        if(regexp_full_match(f[2], '\d{4}-\d\d?-\d\d?') AND f[2] NOT LIKE '0000%',
           try_cast(f[2] AS DATE), NULL) AS report_date,
        f[3] AS title,
        if(regexp_full_match(f[4], '[+-]?\d+(\.\d+)?'),
           try_cast(try_cast(f[4] AS DECIMAL(38, 0)) AS DECIMAL(18, 0)), NULL) AS revenue,
        if(regexp_full_match(f[5], '[+-]?\d+(\.\d+)?'),
           try_cast(try_cast(f[5] AS DECIMAL(38, 0)) AS DECIMAL(10, 0)), NULL) AS theaters,
        f[6] AS distributor
    FROM fields
)
SELECT
    *,
    CASE WHEN f[2] IS NOT NULL AND report_date IS NULL THEN 2
         WHEN f[4] IS NOT NULL AND revenue IS NULL THEN 4
         WHEN f[5] IS NOT NULL AND theaters IS NULL THEN 5 END AS bad_field
FROM typed
