"""Daily box office revenue on Spark: from CSVs and movie metadata to a star schema and reports."""
