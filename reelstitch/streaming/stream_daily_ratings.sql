-- uses: typed_ratings
SELECT movie_id, rated_at::DATE AS rated_on, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM typed_ratings
WHERE is_valid AND delivered_on - rated_on <= 7
GROUP BY movie_id, rated_on
