-- uses: keyed_catalog, film_cells
SELECT DISTINCT kaggle_id, title_kind,
       regexp_replace(item, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS title
FROM (
    SELECT kaggle_id, field_name AS title_kind, unnest(cell_items) AS item
    FROM keyed_catalog
    JOIN first_record_per_film USING (imdb_id)
    JOIN film_cells USING (record_pos)
    WHERE file_no IS NULL AND is_alternate_title
    UNION ALL SELECT kaggle_id, 'title', keyed_catalog.title FROM keyed_catalog
    UNION ALL SELECT kaggle_id, 'original_title', original_title FROM keyed_catalog
)
WHERE title <> ''
