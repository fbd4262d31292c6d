-- The bronze revenue that the layers are built from.
SELECT * FROM bronze_revenue
