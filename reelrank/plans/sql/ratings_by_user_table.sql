SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating,
       min(rated_at) AS first_at, max(rated_at) AS last_at
FROM ratings
WHERE user_id BETWEEN 0 AND 2147483647 AND movie_id BETWEEN 0 AND 2147483647 AND rating IS NOT NULL AND isfinite(rating)
GROUP BY user_id
