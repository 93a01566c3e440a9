-- uses: film_cells, film_pages
SELECT *,
       n_before / (SELECT nullif(count(*), 0) FROM film_pages WHERE file_no IS NULL) AS share_before,
       n_after / (SELECT nullif(count(file_no), 0) FROM film_pages) AS share_after,
       CASE WHEN n_before = 0 THEN 'new' WHEN n_after = 0 THEN 'gone' ELSE 'both' END AS drift
FROM (
    SELECT field_name, count(*) - count(file_no) AS n_before, count(file_no) AS n_after
    FROM film_cells
    GROUP BY field_name
)
