-- train_test_split: reference result over the stored tables (DuckDB dialect)
WITH valid AS (SELECT * FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
  AND user_id BETWEEN 0 AND 2147483647 AND movie_id BETWEEN 0 AND 2147483647
  AND NOT isnan(rating) AND NOT isinf(rating))
SELECT user_id, movie_id, rating, rated_at, ((((((((user_id) % 2147483647 + 2147483647) % 2147483647) * 1000003 + (((movie_id) % 2147483647 + 2147483647) % 2147483647) * 7919 + 12345) % 2147483647) * (((((user_id) % 2147483647 + 2147483647) % 2147483647) * 1000003 + (((movie_id) % 2147483647 + 2147483647) % 2147483647) * 7919 + 12345) % 2147483647)) % 2147483647) % 100) < 80 AS is_train FROM valid
