-- Every key of every readable page, JSON nulls included. Snapshot pages have no file_no.
-- uses: delivered_pages
SELECT *, CASE WHEN cell_items IS NOT NULL THEN coalesce(array_to_string(cell_items, ' '), '') END AS cell_text
FROM (
    SELECT file_no, record_pos, entry.key AS field_name, entry.id AS place,
           CASE entry.type
               WHEN 'VARCHAR' THEN 'string' WHEN 'ARRAY' THEN 'list' WHEN 'NULL' THEN NULL ELSE 'other'
           END AS cell_kind,
           CASE entry.type
               WHEN 'NULL' THEN NULL
               WHEN 'ARRAY' THEN list_filter(entry.value ->> '$[*]', lambda item: item IS NOT NULL)
               ELSE [entry.value ->> '$']
           END AS cell_items
    FROM (
        SELECT NULL::BIGINT AS file_no, record_pos, record_json
        FROM scraped_films
        WHERE CASE WHEN json_valid(record_json) THEN json_type(record_json) = 'OBJECT' END
        UNION ALL
        SELECT file_no, element_no, record_json FROM delivered_pages
    ), json_each(record_json) AS entry
)
