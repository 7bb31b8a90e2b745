-- movie_rating_counts: reference result over the stored tables (DuckDB dialect)
SELECT m.movie_id, m.title, CAST(COUNT(*) AS BIGINT) AS n_ratings
FROM ratings r JOIN movies m ON r.movie_id = m.movie_id
GROUP BY m.movie_id, m.title
