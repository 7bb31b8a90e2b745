-- distinct_users: reference result over the stored tables (DuckDB dialect)
SELECT DISTINCT user_id FROM ratings WHERE user_id IS NOT NULL
