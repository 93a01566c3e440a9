-- uses: ingest_ratings_csv
SELECT DISTINCT user_id, movie_id, rating, make_timestamp(rated_epoch * 1000000) AS rated_at
FROM ingest_ratings_csv
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5
  AND rated_epoch BETWEEN -62135596800 AND 253402300799
