-- stream_movie_rating_counts: reference result over the stored tables (DuckDB dialect)
SELECT movie_id, CAST(COUNT(*) AS BIGINT) AS n_ratings FROM ratings
WHERE movie_id IS NOT NULL GROUP BY movie_id
