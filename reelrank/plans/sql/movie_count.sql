-- movie_count: reference result over the stored tables (DuckDB dialect)
SELECT CAST(COUNT(*) AS BIGINT) AS n_movies FROM movies
