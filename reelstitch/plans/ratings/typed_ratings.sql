SELECT user_id, movie_id, rating,
       CASE WHEN rated_epoch BETWEEN -62135596800 AND 253402300799
            THEN make_timestamp(rated_epoch * 1000000)
       END AS rated_at,
       delivered_on,
       coalesce(
           user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_at IS NOT NULL
               AND rating BETWEEN 0.5 AND 5,
           false
       ) AS is_valid,
       year(rated_at)::INTEGER AS rated_year
FROM film_ratings
