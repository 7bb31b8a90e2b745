-- stream_daily_movie_counts: reference result over the stored tables (DuckDB dialect)
SELECT CAST(CAST(rated_at AT TIME ZONE 'UTC' AS DATE) AS DATE) AS day, movie_id, CAST(COUNT(*) AS BIGINT) AS n_ratings
FROM ratings WHERE movie_id IS NOT NULL AND rated_at IS NOT NULL GROUP BY 1, 2
