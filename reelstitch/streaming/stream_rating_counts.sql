-- uses: rating_counts
SELECT movie_id, rating, n_ratings FROM rating_counts
