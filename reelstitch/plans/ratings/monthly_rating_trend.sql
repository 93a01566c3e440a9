-- uses: typed_ratings
WITH months AS (
    SELECT movie_id, date_trunc('month', rated_at)::DATE AS rated_month,
           count(*) AS n_ratings, sum(rating) AS total
    FROM typed_ratings
    WHERE is_valid
    GROUP BY ALL
)
SELECT movie_id, this.rated_month, this.n_ratings, this.total / this.n_ratings AS mean_rating,
       sum(past.n_ratings)::BIGINT AS n_to_date, sum(past.total) / sum(past.n_ratings) AS mean_to_date,
       coalesce(
           max(past.n_ratings) FILTER (past.rated_month = this.rated_month - INTERVAL 1 MONTH), 0
       ) AS n_previous_month
FROM months AS this
JOIN months AS past USING (movie_id)
WHERE past.rated_month <= this.rated_month
GROUP BY movie_id, this.rated_month, this.n_ratings, this.total
