-- uses: screen_film_records, page_cells
SELECT record_pos,
       max(cell_text) FILTER (field_name = 'url') AS url,
       max(cell_text) FILTER (field_name = 'title') AS title,
       count(field_name)::INTEGER AS n_keys,
       record_json
FROM scraped_films
JOIN screen_film_records USING (record_pos)
LEFT JOIN (SELECT * FROM page_cells WHERE file_no IS NULL) USING (record_pos)
WHERE verdict <> 'malformed'
GROUP BY record_pos, record_json
ORDER BY record_pos
LIMIT 5
