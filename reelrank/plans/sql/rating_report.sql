WITH genres AS (
    SELECT movie_id, list_distinct(list_filter(list_transform(string_split(coalesce(genres, ''), '|'),
                                                              lambda g: lower(regexp_replace(g, '^\s+|\s+$', '', 'g'))), lambda g: g <> '')) AS found
    FROM movies
), valid AS (
    SELECT found, rating, year(rated_at) AS year, month(rated_at) AS month
    FROM ratings JOIN genres USING (movie_id)
    WHERE user_id BETWEEN 0 AND 2147483647 AND movie_id BETWEEN 0 AND 2147483647
      AND rating IS NOT NULL AND isfinite(rating) AND rated_at IS NOT NULL
), by_genre AS (
    SELECT unnest(CASE WHEN len(found) > 0 THEN found ELSE ['(none)'] END) AS genre, year, month, rating FROM valid
)
SELECT genre, year, month, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM by_genre GROUP BY GROUPING SETS ((genre, year, month), (genre, year), (genre))
UNION ALL
SELECT NULL, year, month, count(*), avg(rating)
FROM valid GROUP BY GROUPING SETS ((year, month), (year), ()) HAVING count(*) > 0
