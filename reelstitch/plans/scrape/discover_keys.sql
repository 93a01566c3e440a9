-- uses: page_cells
SELECT field_name,
       row_number() OVER (ORDER BY min((record_pos, place))) AS key_order,
       min(record_pos) AS first_record_pos,
       count(*) AS n_records,
       count(*) FILTER (cell_kind = 'string') AS n_string,
       count(*) FILTER (cell_kind = 'list') AS n_list,
       count(*) FILTER (cell_kind IS NULL) AS n_null,
       count(*) FILTER (cell_kind = 'other') AS n_other
FROM page_cells
WHERE file_no IS NULL
GROUP BY field_name
