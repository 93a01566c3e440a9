-- uses: first_record_per_film, scraped_cells
SELECT record_pos, imdb_id, cell_kind, len(cell_items)::INTEGER AS n_items, cell_text
FROM first_record_per_film
JOIN scraped_cells USING (record_pos)
WHERE field_name = 'Box office' AND cell_kind <> 'string'
