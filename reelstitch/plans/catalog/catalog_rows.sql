-- The catalogue row of each accepted pair, with the metadata line that it was made from.
-- uses: match_sources
SELECT line_no, scraped.imdb_id, id AS kaggle_id, metadata.title, original_title, tagline,
       belongs_to_collection, url AS wikipedia_url, imdb_link,
       CASE WHEN runtime = 0 THEN running_time ELSE runtime END AS runtime,
       CASE WHEN metadata.budget = 0 THEN scraped.budget ELSE metadata.budget END AS budget,
       CASE WHEN revenue = 0 THEN box_office ELSE revenue END AS revenue,
       metadata.release_date, popularity, vote_average, vote_count, genres, original_language,
       overview, spoken_languages, country, metadata.production_companies, production_countries,
       distributor, producers, director, starring, cinematography, editors, writers, composers, based_on
FROM (SELECT record_pos, line_no FROM match_sources WHERE NOT rejected)
JOIN clean_scraped_records AS scraped USING (record_pos)
JOIN clean_metadata AS metadata USING (line_no)
