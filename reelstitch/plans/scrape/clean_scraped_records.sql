-- uses: typed_film_pages, first_record_per_film
SELECT * EXCLUDE (file_no, date_form)
FROM typed_film_pages
WHERE file_no IS NULL AND record_pos IN (SELECT record_pos FROM first_record_per_film)
