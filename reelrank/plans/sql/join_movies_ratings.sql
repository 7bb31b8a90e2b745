-- join_movies_ratings: reference result over the stored tables (DuckDB dialect)
SELECT m.movie_id, m.title, m.genres, r.user_id, r.rating
FROM ratings r JOIN movies m ON r.movie_id = m.movie_id
