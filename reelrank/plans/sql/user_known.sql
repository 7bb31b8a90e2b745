-- user_known: reference result over the stored tables (DuckDB dialect)
WITH h AS (SELECT COALESCE(MAX(user_id), 0) AS h FROM ratings)
SELECT form_id, user_id, COALESCE(user_id <= h.h, false) AS is_known FROM rating_forms, h
