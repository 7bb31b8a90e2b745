-- ingest_rating_uploads: reference result over the stored tables (DuckDB dialect)
WITH split_bodies AS (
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
  FROM parsed)
SELECT upload_id, line_no, user_id, movie_id, rating, error FROM upload_rows
