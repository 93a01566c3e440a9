-- uses: reconciled_catalog
SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       CASE WHEN movie_id IN (SELECT kaggle_id FROM match_sources) THEN 'rejected'
            WHEN movie_id IN (SELECT id FROM clean_metadata) THEN 'no_partner'
            WHEN movie_id IN (SELECT id FROM film_metadata) THEN 'metadata_dropped'
            ELSE 'no_metadata'
       END AS reason
FROM film_ratings
ANTI JOIN reconciled_catalog ON movie_id = kaggle_id
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
GROUP BY movie_id
