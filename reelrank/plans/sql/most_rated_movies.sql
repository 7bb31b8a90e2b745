-- most_rated_movies: reference result over the stored tables (DuckDB dialect)
WITH counts AS (
  SELECT m.movie_id, m.title, CAST(COUNT(*) AS BIGINT) AS n_ratings
  FROM ratings r JOIN movies m ON r.movie_id = m.movie_id GROUP BY m.movie_id, m.title),
ranked AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY n_ratings DESC, movie_id) AS INTEGER) AS rank, movie_id, title, n_ratings
  FROM counts)
SELECT rank, movie_id, title, n_ratings FROM ranked WHERE rank <= 200
