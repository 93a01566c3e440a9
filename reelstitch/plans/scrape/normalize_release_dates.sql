-- uses: typed_film_pages
SELECT record_pos, release_date, date_form FROM typed_film_pages WHERE file_no IS NULL
