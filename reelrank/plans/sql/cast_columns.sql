-- cast_columns: reference result over the stored tables (DuckDB dialect)
SELECT request_id,
  CASE WHEN user_id BETWEEN -2147483648 AND 2147483647 THEN CAST(user_id AS INTEGER) END AS user_id,
  CASE WHEN movie_id BETWEEN -2147483648 AND 2147483647 THEN CAST(movie_id AS INTEGER) END AS movie_id
FROM prediction_requests
