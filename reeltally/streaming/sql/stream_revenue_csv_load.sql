-- The stream appends what one batch load would.
-- uses: revenue_csv_load
SELECT * FROM revenue_csv_load
