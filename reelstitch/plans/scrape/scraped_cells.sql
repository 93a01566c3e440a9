-- uses: page_cells
SELECT record_pos, field_name, cell_kind, cell_items, cell_text
FROM page_cells
WHERE file_no IS NULL AND cell_kind IS NOT NULL
