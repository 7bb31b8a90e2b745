-- cold_start_requests: reference result over the stored tables (DuckDB dialect)
WITH RECURSIVE valid AS (SELECT * FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
  AND user_id BETWEEN 0 AND 2147483647 AND movie_id BETWEEN 0 AND 2147483647
  AND NOT isnan(rating) AND NOT isinf(rating)),
split AS (SELECT user_id, movie_id, rating, rated_at, ((((((((user_id) % 2147483647 + 2147483647) % 2147483647) * 1000003 + (((movie_id) % 2147483647 + 2147483647) % 2147483647) * 7919 + 12345) % 2147483647) * (((((user_id) % 2147483647 + 2147483647) % 2147483647) * 1000003 + (((movie_id) % 2147483647 + 2147483647) % 2147483647) * 7919 + 12345) % 2147483647)) % 2147483647) % 100) < 80 AS is_train FROM valid),
train AS (SELECT * FROM split WHERE is_train),
uf AS (SELECT u, [CAST(((u * (j + 3) + 7 * j) % 17 - 8) AS DOUBLE) / 16 FOR j IN range(10)] AS uv FROM (SELECT DISTINCT user_id AS u FROM train)),
mf AS (SELECT m, [CAST(((m * (j + 5) + 3 * j) % 13 - 6) AS DOUBLE) / 16 FOR j IN range(10)] AS mv FROM (SELECT DISTINCT movie_id AS m FROM train))
SELECT r.request_id, r.user_id IN (SELECT u FROM uf) AS user_in_train, r.movie_id IN (SELECT m FROM mf) AS movie_in_train,
       NOT (r.user_id IN (SELECT u FROM uf) AND r.movie_id IN (SELECT m FROM mf)) AS is_cold
FROM prediction_requests r
