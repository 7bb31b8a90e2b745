WITH valid AS (
    SELECT user_id, movie_id, rated_at,
           lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) AS before
    FROM ratings
    WHERE user_id BETWEEN 0 AND 2147483647 AND movie_id BETWEEN 0 AND 2147483647
      AND rating IS NOT NULL AND isfinite(rating) AND rated_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (before IS NULL OR rated_at > before + INTERVAL 720 HOUR)
               OVER (PARTITION BY user_id ORDER BY rated_at RANGE UNBOUNDED PRECEDING) AS spell
    FROM valid
)
SELECT user_id, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*) AS n_ratings,
       count(DISTINCT movie_id) AS n_movies
FROM numbered
GROUP BY user_id, spell
