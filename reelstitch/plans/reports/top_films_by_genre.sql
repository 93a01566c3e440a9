-- uses: film_attributes, current_ratings
SELECT entry_name AS genre,
       (row_number() OVER (PARTITION BY entry_name ORDER BY weighted_rating DESC, kaggle_id))::INTEGER AS film_rank,
       kaggle_id, title, n_ratings, weighted_rating
FROM (
    SELECT kaggle_id, title, count(*) AS n_ratings,
           (sum(rating) + 20 * (SELECT avg(rating) FROM current_ratings)) / (count(*) + 20) AS weighted_rating
    FROM keyed_catalog
    JOIN current_ratings ON movie_id = kaggle_id
    GROUP BY kaggle_id, title
)
JOIN film_attributes USING (kaggle_id)
WHERE attribute_name = 'genres'
QUALIFY film_rank <= 10
