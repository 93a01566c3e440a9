-- uses: money_cells, date_cells, duration_cells
SELECT merged_name AS field_name,
       regexp_replace(regexp_replace(cell_text, '[0-9]+', '9', 'g'), '[\t-\r\x85\pZ]+', ' ', 'g') AS text_shape,
       count(*) AS n_cells,
       count(*) FILTER (is_lost) AS n_unparsed,
       min(record_pos) AS first_record_pos
FROM (
    SELECT *, dollars IS NULL AS is_lost FROM money_cells
    UNION ALL BY NAME SELECT *, release_date IS NULL AS is_lost FROM date_cells
    UNION ALL BY NAME SELECT *, running_time = 0 AS is_lost FROM duration_cells
)
WHERE file_no IS NULL
GROUP BY merged_name, text_shape
