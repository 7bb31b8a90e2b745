-- ingest_rating_json: reference result over the stored tables (DuckDB dialect)
WITH deliveries AS (SELECT DISTINCT payload_id, payload FROM rating_payloads),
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
  SELECT payload_id, NULL::INTEGER, NULL::BIGINT, NULL::BIGINT, NULL::DOUBLE, 'bad_payload' FROM shaped WHERE NOT ok)
SELECT payload_id, element_no, user_id, movie_id, rating, error FROM json_rows
