-- The ratings with a user per film and rating value.
SELECT movie_id, rating, count(user_id) AS n_ratings
FROM film_ratings
WHERE movie_id IS NOT NULL AND rating IS NOT NULL
GROUP BY movie_id, rating
