-- sample_catalog: reference result over the stored tables (DuckDB dialect)
SELECT movie_id, title, genres FROM movies WHERE ((((((((movie_id) % 2147483647 + 2147483647) % 2147483647) * 1000003 + (((0) % 2147483647 + 2147483647) % 2147483647) * 7919 + 12345) % 2147483647) * (((((movie_id) % 2147483647 + 2147483647) % 2147483647) * 1000003 + (((0) % 2147483647 + 2147483647) % 2147483647) * 7919 + 12345) % 2147483647)) % 2147483647) % 100) < 1
