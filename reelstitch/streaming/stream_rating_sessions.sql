-- uses: typed_ratings
WITH marked AS (
    SELECT *, rated_at - lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at)
                  > INTERVAL 30 MINUTE AS after_break
    FROM typed_ratings
    WHERE is_valid
), numbered AS (
    SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY user_id ORDER BY rated_at) AS sitting
    FROM marked
)
SELECT user_id, min(rated_at) AS session_start, max(rated_at) AS session_end,
       count(*) AS n_ratings, avg(rating) AS mean_rating
FROM numbered
GROUP BY user_id, sitting
