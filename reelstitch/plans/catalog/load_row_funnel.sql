-- uses: screen_film_records, reconciled_catalog
WITH counted AS (
    SELECT movie_id FROM film_ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
)
SELECT 'scraped_read' AS stage_name, count(*) AS n_rows FROM scraped_films
UNION ALL SELECT 'scraped_screened', count(*) FROM screen_film_records WHERE verdict = 'film'
UNION ALL SELECT 'scraped_kept', count(*) FROM first_record_per_film
UNION ALL SELECT 'metadata_read', count(*) FROM film_metadata
UNION ALL SELECT 'metadata_not_adult', count(*) FROM film_metadata WHERE adult = 'False'
UNION ALL SELECT 'metadata_clean', count(*) FROM clean_metadata
UNION ALL SELECT 'pairs_matched', count(*) FROM match_sources
UNION ALL SELECT 'catalog_rows', count(*) FROM reconciled_catalog
UNION ALL SELECT 'ratings_read', count(*) FROM film_ratings
UNION ALL SELECT 'ratings_counted', count(*) FROM counted
UNION ALL SELECT 'ratings_attached', count(*) FROM counted
          WHERE movie_id IN (SELECT kaggle_id FROM reconciled_catalog)
