-- pick_movie_to_rate: reference result over the stored tables (DuckDB dialect)
WITH counts AS (
  SELECT m.movie_id, m.title, CAST(COUNT(*) AS BIGINT) AS n_ratings
  FROM ratings r JOIN movies m ON r.movie_id = m.movie_id GROUP BY m.movie_id, m.title),
popular AS (
  SELECT * FROM (SELECT CAST(ROW_NUMBER() OVER (ORDER BY n_ratings DESC, movie_id) AS INTEGER) AS rank, movie_id, title FROM counts)
  WHERE rank <= 200),
hits AS (
  SELECT f.form_id, MIN(p.rank) AS rank FROM rating_forms f, popular p
  WHERE ((((((((f.form_id) % 2147483647 + 2147483647) % 2147483647) * 1000003 + (((p.movie_id) % 2147483647 + 2147483647) % 2147483647) * 7919 + 12345) % 2147483647) * (((((f.form_id) % 2147483647 + 2147483647) % 2147483647) * 1000003 + (((p.movie_id) % 2147483647 + 2147483647) % 2147483647) * 7919 + 12345) % 2147483647)) % 2147483647) % 100) < 5 GROUP BY f.form_id),
chosen AS (
  SELECT f.form_id, COALESCE(h.rank, 1) AS rank FROM rating_forms f LEFT JOIN hits h USING (form_id))
SELECT c.form_id, c.rank, p.movie_id, p.title FROM chosen c JOIN popular p ON p.rank = c.rank
