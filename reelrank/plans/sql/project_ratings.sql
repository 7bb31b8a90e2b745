-- project_ratings: reference result over the stored tables (DuckDB dialect)
SELECT user_id, movie_id, rating FROM ratings
