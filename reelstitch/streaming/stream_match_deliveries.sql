-- uses: typed_film_pages, ingest_metadata_csv
SELECT file_no, record_pos::INTEGER AS element_no, line_no, imdb_id,
       scraped.title AS title_wiki, metadata.title AS title_kaggle,
       (exported_at::DATE - delivered_on)::INTEGER AS gap_days
FROM typed_film_pages AS scraped
JOIN scrape_files USING (file_no)
JOIN ingest_metadata_csv AS metadata USING (imdb_id)
WHERE adult = 'False' AND gap_days BETWEEN -30 AND 30
