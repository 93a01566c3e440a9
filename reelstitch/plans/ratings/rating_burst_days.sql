-- uses: typed_ratings
WITH daily AS (
    SELECT movie_id, rated_at::DATE AS rated_on, count(*) AS n_ratings, sum(rating) AS total
    FROM (SELECT DISTINCT user_id, movie_id, rating, rated_at FROM typed_ratings WHERE is_valid)
    GROUP BY ALL
)
SELECT this.movie_id, this.rated_on, this.n_ratings,
       coalesce(sum(past.n_ratings), 0)::BIGINT AS n_before,
       this.total / this.n_ratings AS mean_rating, sum(past.total) / sum(past.n_ratings) AS mean_before
FROM daily AS this
LEFT JOIN daily AS past
  ON past.movie_id = this.movie_id AND this.rated_on - past.rated_on BETWEEN 1 AND 28
WHERE this.n_ratings >= 20
GROUP BY this.movie_id, this.rated_on, this.n_ratings, this.total
HAVING 28 * this.n_ratings > 10 * n_before
