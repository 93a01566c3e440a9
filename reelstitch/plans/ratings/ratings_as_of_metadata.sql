-- uses: typed_ratings, stream_rating_dedup, metadata_history
SELECT ratings.*, version_no, title, budget, revenue, runtime
FROM (
    SELECT user_id, movie_id, rating, rated_at FROM typed_ratings WHERE is_valid
    UNION
    SELECT * FROM stream_rating_dedup
) AS ratings
LEFT JOIN metadata_history
    ON id = movie_id
   AND rated_at >= coalesce(valid_from, '-infinity')
   AND rated_at < coalesce(valid_to, 'infinity')
