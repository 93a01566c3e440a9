-- uses: film_cells
SELECT record_pos, merged_name AS field_name, film_cells.field_name AS source_key, cell_items
FROM film_cells
WHERE file_no IS NULL AND spelling_rank = 1 AND merged_name IN (
    'Composer(s)', 'Country', 'Director', 'Distributor', 'Editor(s)', 'Producer(s)',
    'Production company(s)', 'Release date', 'Running time', 'Writer(s)'
)
