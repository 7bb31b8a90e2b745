-- allocate_user_ids: reference result over the stored tables (DuckDB dialect)
WITH RECURSIVE h0 AS (SELECT COALESCE(MAX(user_id), 0) AS h FROM ratings),
ordered AS (SELECT form_id, user_id, ROW_NUMBER() OVER (ORDER BY submitted_at, form_id) AS rn FROM rating_forms),
walk(rn, form_id, uid, is_new, h) AS (
  SELECT 0::BIGINT, NULL::BIGINT, NULL::BIGINT, NULL::BOOLEAN, h FROM h0
  UNION ALL
  SELECT o.rn, o.form_id,
         CASE WHEN o.user_id IS NULL THEN w.h + 1 ELSE o.user_id END,
         o.user_id IS NULL OR o.user_id > w.h,
         CASE WHEN o.user_id IS NULL THEN w.h + 1 WHEN o.user_id > w.h THEN o.user_id ELSE w.h END
  FROM walk w JOIN ordered o ON o.rn = w.rn + 1),
allocated AS (SELECT form_id, uid AS user_id, is_new FROM walk WHERE rn > 0)
SELECT form_id, user_id, is_new FROM allocated
