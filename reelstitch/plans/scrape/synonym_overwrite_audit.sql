-- uses: film_cells
SELECT record_pos, lost.field_name AS lost_key, merged_name AS field_name,
       lost.cell_text AS lost_text, kept.field_name AS kept_key, kept.cell_text AS kept_text
FROM film_cells AS lost
JOIN film_cells AS kept USING (record_pos, merged_name)
WHERE lost.file_no IS NULL AND kept.file_no IS NULL AND kept.spelling_rank = 1
  AND lost.cell_text IS NOT NULL AND lost.cell_text IS DISTINCT FROM kept.cell_text
