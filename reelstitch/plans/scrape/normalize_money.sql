-- uses: typed_film_pages
SELECT record_pos, box_office, budget FROM typed_film_pages WHERE file_no IS NULL
