-- The pages that describe a film, with their title id and address.
-- uses: page_cells
SELECT file_no, record_pos, left(full_id, 9) AS imdb_id, full_id, url
FROM (
    SELECT file_no, record_pos,
           max(nullif(regexp_extract(cell_text, 'tt[0-9]{7,}'), ''))
               FILTER (field_name = 'imdb_link' AND cell_kind = 'string') AS full_id,
           max(cell_text) FILTER (field_name = 'url') AS url
    FROM page_cells
    GROUP BY file_no, record_pos
    HAVING bool_or(field_name IN ('Director', 'Directed by'))
       AND bool_or(field_name = 'imdb_link')
       AND NOT bool_or(field_name = 'No. of episodes')
)
