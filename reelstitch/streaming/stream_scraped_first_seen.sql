-- uses: typed_film_pages
SELECT file_no, record_pos::INTEGER AS element_no, imdb_id, title, director,
       box_office, budget, release_date, running_time
FROM typed_film_pages
QUALIFY row_number() OVER (PARTITION BY imdb_id ORDER BY file_no NULLS FIRST, record_pos) = 1
    AND file_no IS NOT NULL
