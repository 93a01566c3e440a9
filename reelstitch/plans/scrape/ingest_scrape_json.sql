-- Two record_json texts are equal if they parse to the same object, whatever their layout.
-- uses: delivered_pages, page_cells
SELECT pages.file_no, element_no, delivered_on,
       max(cell_text) FILTER (field_name = 'url') AS url,
       max(cell_text) FILTER (field_name = 'title') AS title,
       list_sort(json_keys(record_json)) AS record_keys,
       record_json
FROM delivered_pages AS pages
LEFT JOIN page_cells AS cells ON cells.file_no = pages.file_no AND record_pos = element_no
GROUP BY pages.file_no, element_no, delivered_on, record_json
