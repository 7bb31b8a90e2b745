-- max_user_id: reference result over the stored tables (DuckDB dialect)
SELECT CAST(COALESCE(MAX(user_id), 0) AS BIGINT) AS max_user_id FROM ratings
