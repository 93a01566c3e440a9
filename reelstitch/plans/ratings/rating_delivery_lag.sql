-- uses: typed_ratings
SELECT date_trunc('month', delivered_on)::DATE AS delivered_month,
       (delivered_on - rated_at::DATE)::INTEGER AS lag_days,
       count(*) AS n_ratings,
       sum(count(*)) OVER (PARTITION BY delivered_month ORDER BY lag_days)
           / sum(count(*)) OVER (PARTITION BY delivered_month) AS share_within
FROM typed_ratings
WHERE is_valid
GROUP BY delivered_month, lag_days
