-- The bronze answers that the layers are built from.
SELECT title, response, loaded_at FROM bronze_movies
