-- uses: film_attributes, current_ratings
SELECT kaggle_id, entry_name AS collection_name, (row_number() OVER series)::INTEGER AS instalment,
       mean_rating, lag(mean_rating) OVER series AS previous_rating,
       (release_date - lag(release_date) OVER series)::INTEGER AS gap_days,
       CASE WHEN revenue > 0 AND lag(revenue) OVER series > 0
            THEN revenue / lag(revenue) OVER series
       END AS revenue_ratio
FROM keyed_catalog
JOIN film_attributes USING (kaggle_id)
LEFT JOIN (
    SELECT movie_id, avg(rating) AS mean_rating FROM current_ratings GROUP BY movie_id
) ON movie_id = kaggle_id
WHERE attribute_name = 'belongs_to_collection' AND entry_no = 1 AND release_date IS NOT NULL
WINDOW series AS (PARTITION BY entry_name ORDER BY release_date, kaggle_id)
