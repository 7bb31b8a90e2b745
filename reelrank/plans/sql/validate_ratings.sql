-- validate_ratings: reference result over the stored tables (DuckDB dialect)
SELECT user_id, movie_id, rating, rated_at,
  CASE WHEN user_id IS NULL OR movie_id IS NULL OR rating IS NULL THEN 'missing'
       WHEN user_id NOT BETWEEN 0 AND 2147483647 OR movie_id NOT BETWEEN 0 AND 2147483647 THEN 'id_range'
       WHEN isnan(rating) OR isinf(rating) THEN 'not_finite' END AS reason
FROM ratings
