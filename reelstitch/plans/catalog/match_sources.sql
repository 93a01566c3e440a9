-- uses: clean_scraped_records, clean_metadata
SELECT record_pos, line_no, scraped.imdb_id, id AS kaggle_id,
       scraped.title AS title_wiki, metadata.title AS title_kaggle,
       scraped.budget AS budget_wiki, metadata.budget AS budget_kaggle,
       scraped.release_date AS release_date_wiki, metadata.release_date AS release_date_kaggle,
       coalesce(
           scraped.release_date > DATE '1996-01-01' AND metadata.release_date < DATE '1965-01-01', false
       ) AS rejected
FROM clean_scraped_records AS scraped
JOIN clean_metadata AS metadata ON scraped.imdb_id IS NOT DISTINCT FROM metadata.imdb_id
