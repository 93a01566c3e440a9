-- uses: typed_ratings, film_attributes
SELECT entry_name AS genre, date_trunc('month', rated_at)::DATE AS rated_month,
       count(*) AS n_ratings, avg(rating) AS mean_rating
FROM typed_ratings
LEFT JOIN film_attributes ON kaggle_id = movie_id AND attribute_name = 'genres'
WHERE is_valid
GROUP BY genre, rated_month
