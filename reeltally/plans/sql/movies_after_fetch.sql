-- Bronze movies once the first fetch run has ended.
-- uses: metadata_fetch_load
FROM bronze_movies UNION ALL BY NAME FROM metadata_fetch_load
