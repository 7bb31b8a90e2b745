WITH sets AS (
    SELECT movie_id, title, list_distinct(list_transform(regexp_extract_all(title, '[\p{L}\p{M}\p{Nd}]+'), lambda w: lower(w))) AS words
    FROM movies
), pairs AS (
    SELECT a.movie_id, b.movie_id AS similar_id, a.title, b.title AS similar_title,
           len(list_intersect(a.words, b.words)) AS shared, len(a.words) + len(b.words) AS total
    FROM sets a JOIN sets b ON a.movie_id < b.movie_id
)
SELECT movie_id, similar_id, title, similar_title, shared / (total - shared) AS similarity
FROM pairs WHERE shared > 0 AND shared * 4 >= (total - shared) * 3
