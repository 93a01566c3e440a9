-- uses: film_cells
SELECT record_pos,
       list(field_name ORDER BY field_name) FILTER (is_alternate_title) AS alt_keys,
       list(cell_text ORDER BY field_name) FILTER (is_alternate_title) AS alt_titles,
       (count(*) FILTER (NOT is_alternate_title))::INTEGER AS n_other_keys
FROM film_cells
WHERE file_no IS NULL
GROUP BY record_pos
