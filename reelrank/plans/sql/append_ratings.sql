-- append_ratings: reference result over the stored tables (DuckDB dialect)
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
  FROM kept),
split_bodies AS (
  SELECT upload_id, user_id, string_split(regexp_replace(body, '^\x{FEFF}', ''), chr(10)) AS parts
  FROM rating_uploads),
numbered AS (
  SELECT upload_id, user_id, parts, unnest(range(1, len(parts) + 1)) AS i FROM split_bodies),
lines AS (
  SELECT upload_id, user_id, CAST(i AS INTEGER) AS line_no, regexp_replace(parts[i], '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS line FROM numbered),
fielded AS (
  SELECT upload_id, user_id, line_no, string_split(line, ',') AS f FROM lines WHERE length(line) > 0),
parsed AS (
  SELECT upload_id, user_id, line_no, len(f) AS n_fields,
         (CASE WHEN regexp_full_match(regexp_replace(f[1], '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(f[1], '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS HUGEINT) BETWEEN 0 AND 2147483647 THEN TRY_CAST(regexp_replace(f[1], '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS BIGINT) END) AS m,
         (CASE WHEN regexp_full_match(regexp_replace(f[2], '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(f[2], '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(f[2], '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) AS r
  FROM fielded),
upload_rows AS (
  SELECT upload_id, line_no, user_id,
         CASE WHEN n_fields >= 2 AND m IS NOT NULL AND r IS NOT NULL THEN m END AS movie_id,
         CASE WHEN n_fields >= 2 AND m IS NOT NULL AND r IS NOT NULL THEN r END AS rating,
         CASE WHEN n_fields < 2 THEN 'missing_field' WHEN m IS NULL THEN 'bad_movie_id'
              WHEN r IS NULL THEN 'bad_rating' END AS error
  FROM parsed),
deliveries AS (SELECT DISTINCT payload_id, payload FROM rating_payloads),
shaped AS (
  SELECT payload_id, payload,
         COALESCE(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT'
                       AND json_type(payload, '$.ratings') = 'ARRAY' END, false) AS ok
  FROM deliveries),
elements AS (
  SELECT payload_id, unnest(range(0, CAST(json_array_length(payload, '$.ratings') AS BIGINT))) AS i, payload
  FROM shaped WHERE ok),
values_ AS (
  SELECT payload_id, CAST(i AS INTEGER) AS element_no, e,
         CASE WHEN json_type(e) = 'OBJECT' THEN (CASE WHEN json_type(e, '$.userId') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(e, '$.userId') AS HUGEINT) BETWEEN 0 AND 2147483647 THEN TRY_CAST(json_extract_string(e, '$.userId') AS BIGINT) WHEN json_type(e, '$.userId') = 'VARCHAR' THEN (CASE WHEN regexp_full_match(json_extract_string(e, '$.userId'), '[+-]?[0-9]+') AND TRY_CAST(json_extract_string(e, '$.userId') AS HUGEINT) BETWEEN 0 AND 2147483647 THEN TRY_CAST(json_extract_string(e, '$.userId') AS BIGINT) END) END) END AS u,
         CASE WHEN json_type(e) = 'OBJECT' THEN (CASE WHEN json_type(e, '$.movieId') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(e, '$.movieId') AS HUGEINT) BETWEEN 0 AND 2147483647 THEN TRY_CAST(json_extract_string(e, '$.movieId') AS BIGINT) WHEN json_type(e, '$.movieId') = 'VARCHAR' THEN (CASE WHEN regexp_full_match(json_extract_string(e, '$.movieId'), '[+-]?[0-9]+') AND TRY_CAST(json_extract_string(e, '$.movieId') AS HUGEINT) BETWEEN 0 AND 2147483647 THEN TRY_CAST(json_extract_string(e, '$.movieId') AS BIGINT) END) END) END AS m,
         CASE WHEN json_type(e) = 'OBJECT' THEN (CASE WHEN json_type(e, '$.rating') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(TRY_CAST(json_extract_string(e, '$.rating') AS DOUBLE)) THEN TRY_CAST(json_extract_string(e, '$.rating') AS DOUBLE) WHEN json_type(e, '$.rating') = 'VARCHAR' THEN (CASE WHEN regexp_full_match(json_extract_string(e, '$.rating'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(json_extract_string(e, '$.rating') AS DOUBLE)) THEN TRY_CAST(json_extract_string(e, '$.rating') AS DOUBLE) END) END) END AS r
  FROM (SELECT payload_id, i, json_extract(payload, '$.ratings[' || i || ']') AS e FROM elements)),
json_rows AS (
  SELECT payload_id, element_no,
         CASE WHEN u IS NOT NULL AND m IS NOT NULL AND r IS NOT NULL THEN u END AS user_id,
         CASE WHEN u IS NOT NULL AND m IS NOT NULL AND r IS NOT NULL THEN m END AS movie_id,
         CASE WHEN u IS NOT NULL AND m IS NOT NULL AND r IS NOT NULL THEN r END AS rating,
         CASE WHEN u IS NULL THEN 'bad_user_id' WHEN m IS NULL THEN 'bad_movie_id'
              WHEN r IS NULL THEN 'bad_rating' END AS error
  FROM values_
  UNION ALL
  SELECT payload_id, NULL::INTEGER, NULL::BIGINT, NULL::BIGINT, NULL::DOUBLE, 'bad_payload' FROM shaped WHERE NOT ok),
new_rows AS (
  SELECT 'form' AS source, form_id AS source_id, triple_no AS item_no, user_id, movie_id, rating FROM form_rows WHERE error IS NULL
  UNION ALL
  SELECT 'upload', upload_id, line_no, user_id, movie_id, rating FROM upload_rows WHERE error IS NULL
  UNION ALL
  SELECT 'json', payload_id, element_no, user_id, movie_id, rating FROM json_rows WHERE error IS NULL),
valid AS (SELECT * FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
  AND user_id BETWEEN 0 AND 2147483647 AND movie_id BETWEEN 0 AND 2147483647
  AND NOT isnan(rating) AND NOT isinf(rating)),
appended AS (
  SELECT user_id, movie_id, rating FROM valid
  UNION ALL
  SELECT user_id, movie_id, rating FROM new_rows)
SELECT user_id, movie_id, rating FROM appended
