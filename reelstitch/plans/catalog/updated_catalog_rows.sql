-- The catalogue row that each film page gives with the merged metadata, if the pair is accepted.
-- uses: typed_film_pages, metadata_upsert
SELECT file_no, record_pos, scraped.imdb_id, id AS kaggle_id, metadata.title, original_title, tagline,
       belongs_to_collection, url AS wikipedia_url, imdb_link,
       CASE WHEN runtime = 0 THEN running_time ELSE runtime END AS runtime,
       CASE WHEN metadata.budget = 0 THEN scraped.budget ELSE metadata.budget END AS budget,
       CASE WHEN revenue = 0 THEN box_office ELSE revenue END AS revenue,
       metadata.release_date, popularity, vote_average, vote_count, genres, original_language,
       overview, spoken_languages, country, metadata.production_companies, production_countries,
       distributor, producers, director, starring, cinematography, editors, writers, composers, based_on
FROM typed_film_pages AS scraped
JOIN metadata_upsert AS metadata ON scraped.imdb_id = metadata.imdb_id
WHERE (scraped.release_date > DATE '1996-01-01' AND metadata.release_date < DATE '1965-01-01') IS NOT TRUE
