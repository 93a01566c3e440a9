-- uses: film_pages
SELECT min(record_pos) AS record_pos, imdb_id, count(*) AS n_records
FROM film_pages
WHERE file_no IS NULL
GROUP BY imdb_id
