-- uses: film_pages
SELECT imdb_id, list_sort(list(DISTINCT full_id)) AS full_ids, count(DISTINCT url) AS n_urls,
       count(*) AS n_records, min(record_pos) AS kept_record_pos
FROM film_pages
WHERE file_no IS NULL AND imdb_id IS NOT NULL
GROUP BY imdb_id
HAVING count(DISTINCT full_id) > 1 OR n_urls > 1
