-- The objects in the readable scrape files.
SELECT file_no, element_no::INTEGER AS element_no, delivered_on, element::VARCHAR AS record_json
FROM (
    SELECT file_no, delivered_on,
           unnest(elements) AS element, generate_subscripts(elements, 1) AS element_no
    FROM (
        SELECT *, CASE WHEN json_valid(file_text) THEN json_extract(file_text, '$[*]') END AS elements
        FROM scrape_files
    )
)
WHERE json_type(element) = 'OBJECT'
