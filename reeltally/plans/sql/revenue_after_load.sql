-- Bronze revenue once the pending files are loaded.
-- uses: revenue_csv_load
FROM bronze_revenue UNION ALL BY NAME FROM revenue_csv_load
