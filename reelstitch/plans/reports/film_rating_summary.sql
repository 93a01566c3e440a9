-- uses: keyed_catalog, current_ratings
SELECT kaggle_id, title, count(rating) AS n_ratings, avg(rating) AS mean_rating,
       stddev_pop(rating) AS stddev_rating, median(rating) AS median_rating,
       first(rating ORDER BY n_equal DESC, rating DESC) AS mode_rating,
       CASE WHEN vote_count > 0 THEN vote_average / 2 END AS source_rating
FROM keyed_catalog
LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY movie_id, rating) AS n_equal FROM current_ratings
) ON movie_id = kaggle_id
GROUP BY kaggle_id, title, vote_count, vote_average
