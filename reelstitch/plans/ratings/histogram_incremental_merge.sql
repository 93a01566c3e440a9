-- uses: ingest_ratings_csv
SELECT movie_id, rating, count(*) AS n_ratings, count(line_no) AS n_added
FROM (SELECT * FROM film_ratings UNION ALL BY NAME SELECT * FROM ingest_ratings_csv)
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
GROUP BY movie_id, rating
