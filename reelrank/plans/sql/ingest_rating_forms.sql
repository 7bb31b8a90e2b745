-- ingest_rating_forms: reference result over the stored tables (DuckDB dialect)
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
allocated AS (SELECT form_id, uid AS user_id, is_new FROM walk WHERE rn > 0),
triples AS (
  SELECT f.form_id, a.user_id, f.fields, unnest(range(0, greatest(len(f.fields) - 2, 0), 3)) AS p
  FROM rating_forms f JOIN allocated a USING (form_id)),
kept AS (
  SELECT form_id, user_id, CAST(p / 3 AS INTEGER) AS triple_no,
         (CASE WHEN regexp_full_match(regexp_replace(COALESCE(fields[p + 2].value, ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(COALESCE(fields[p + 2].value, ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS HUGEINT) BETWEEN 0 AND 2147483647 THEN TRY_CAST(regexp_replace(COALESCE(fields[p + 2].value, ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS BIGINT) END) AS m,
         (CASE WHEN regexp_full_match(regexp_replace(COALESCE(fields[p + 3].value, ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(COALESCE(fields[p + 3].value, ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(COALESCE(fields[p + 3].value, ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) AS r
  FROM triples WHERE length(regexp_replace(COALESCE(fields[p + 1].value, ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) > 0),
form_rows AS (
  SELECT form_id, triple_no, user_id,
         CASE WHEN m IS NOT NULL AND r IS NOT NULL THEN m END AS movie_id,
         CASE WHEN m IS NOT NULL AND r IS NOT NULL THEN r END AS rating,
         CASE WHEN m IS NULL THEN 'bad_movie_id' WHEN r IS NULL THEN 'bad_rating' END AS error
  FROM kept)
SELECT form_id, triple_no, user_id, movie_id, rating, error FROM form_rows
