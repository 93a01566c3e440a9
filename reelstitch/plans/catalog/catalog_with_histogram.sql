-- uses: reconciled_catalog, rating_histogram
SELECT reconciled_catalog.*,
       coalesce(rating_0_5, 0) AS rating_0_5, coalesce(rating_1_0, 0) AS rating_1_0,
       coalesce(rating_1_5, 0) AS rating_1_5, coalesce(rating_2_0, 0) AS rating_2_0,
       coalesce(rating_2_5, 0) AS rating_2_5, coalesce(rating_3_0, 0) AS rating_3_0,
       coalesce(rating_3_5, 0) AS rating_3_5, coalesce(rating_4_0, 0) AS rating_4_0,
       coalesce(rating_4_5, 0) AS rating_4_5, coalesce(rating_5_0, 0) AS rating_5_0
FROM reconciled_catalog
LEFT JOIN rating_histogram ON movie_id = kaggle_id
