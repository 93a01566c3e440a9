-- uses: film_attributes
WITH covered AS (
    SELECT kaggle_id, budget, revenue, entry_name AS genre,
           (year(release_date) // 10 * 10)::INTEGER AS release_decade
    FROM keyed_catalog
    JOIN film_attributes USING (kaggle_id)
    WHERE attribute_name = 'genres' AND release_date IS NOT NULL
    GROUP BY kaggle_id, budget, revenue, CUBE (genre, release_decade)
)
SELECT genre, release_decade, count(*) AS n_films,
       count(*) FILTER (budget > 0 AND revenue > 0) AS n_priced,
       sum(budget) FILTER (budget > 0 AND revenue > 0) AS total_budget,
       sum(revenue) FILTER (budget > 0 AND revenue > 0) AS total_revenue,
       median(revenue / nullif(budget, 0)) FILTER (budget > 0 AND revenue > 0) AS median_return
FROM covered
GROUP BY genre, release_decade
