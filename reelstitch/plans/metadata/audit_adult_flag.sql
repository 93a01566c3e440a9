SELECT line_no, adult, id, imdb_id, budget, release_date, title
FROM film_metadata
WHERE adult IS NULL OR adult NOT IN ('True', 'False')
