-- lookup_movies: reference result over the stored tables (DuckDB dialect)
SELECT movie_id, title, genres FROM movies
WHERE movie_id IN (SELECT movie_id FROM prediction_requests)
