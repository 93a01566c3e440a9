-- uses: typed_ratings
SELECT user_id, movie_id, first(rating ORDER BY rated_at DESC, rating DESC) AS rating,
       max(rated_at) AS rated_at, min(rated_at) AS first_rated_at,
       count(DISTINCT (rated_at, rating)) AS n_versions
FROM typed_ratings
WHERE is_valid
GROUP BY user_id, movie_id
