-- uses: film_credits, current_ratings
SELECT person, count(*) AS n_films, min(release_date) AS first_release, max(release_date) AS last_release,
       sum(revenue) FILTER (revenue > 0) AS total_revenue,
       first(kaggle_id ORDER BY revenue DESC, kaggle_id) FILTER (revenue > 0) AS top_kaggle_id,
       coalesce(sum(n), 0)::BIGINT AS n_ratings, sum(total) / sum(n) AS mean_rating
FROM film_credits
JOIN keyed_catalog USING (kaggle_id)
LEFT JOIN (
    SELECT movie_id, count(*) AS n, sum(rating) AS total FROM current_ratings GROUP BY movie_id
) ON movie_id = kaggle_id
WHERE credit_role = 'director'
GROUP BY person
