-- uses: typed_film_pages
SELECT record_pos, running_time FROM typed_film_pages WHERE file_no IS NULL
