-- Every film page with all its typed fields, before deduplication.
-- uses: film_cells, money_cells, date_cells, duration_cells
SELECT file_no, record_pos, imdb_id,
       max(cell_text) FILTER (merged_name = 'url') AS url,
       max(cell_text) FILTER (merged_name = 'title') AS title,
       max(cell_text) FILTER (merged_name = 'imdb_link') AS imdb_link,
       max(cell_text) FILTER (merged_name = 'Language') AS language,
       max(dollars) FILTER (merged_name = 'Box office') AS box_office,
       max(dollars) FILTER (merged_name = 'Budget') AS budget,
       max(release_date) AS release_date,
       max(date_form) AS date_form,
       max(running_time) AS running_time,
       max(cell_items) FILTER (merged_name = 'Country') AS country,
       max(cell_items) FILTER (merged_name = 'Production company(s)') AS production_companies,
       max(cell_items) FILTER (merged_name = 'Distributor') AS distributor,
       max(cell_items) FILTER (merged_name = 'Producer(s)') AS producers,
       max(cell_items) FILTER (merged_name = 'Director') AS director,
       max(cell_items) FILTER (merged_name = 'Starring') AS starring,
       max(cell_items) FILTER (merged_name = 'Cinematography') AS cinematography,
       max(cell_items) FILTER (merged_name = 'Editor(s)') AS editors,
       max(cell_items) FILTER (merged_name = 'Writer(s)') AS writers,
       max(cell_items) FILTER (merged_name = 'Composer(s)') AS composers,
       max(cell_items) FILTER (merged_name = 'Based on') AS based_on
FROM (
    SELECT * FROM film_cells WHERE spelling_rank = 1
    UNION ALL BY NAME SELECT * FROM money_cells
    UNION ALL BY NAME SELECT * FROM date_cells
    UNION ALL BY NAME SELECT * FROM duration_cells
)
GROUP BY file_no, record_pos, imdb_id
