-- uses: current_ratings
WITH fans AS (
    SELECT movie_id, user_id, count(*) OVER (PARTITION BY movie_id) AS n_fans
    FROM current_ratings
    WHERE rating >= 4
)
SELECT a.movie_id,
       (row_number() OVER (
           PARTITION BY a.movie_id ORDER BY count(*) * count(*) / b.n_fans DESC, b.movie_id
       ))::INTEGER AS neighbour_rank,
       b.movie_id AS other_movie_id, count(*) AS n_shared,
       count(*) / sqrt(a.n_fans * b.n_fans) AS similarity
FROM fans AS a
JOIN fans AS b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
GROUP BY a.movie_id, b.movie_id, a.n_fans, b.n_fans
HAVING count(*) >= 3
QUALIFY neighbour_rank <= 10
