-- uses: updated_catalog_rows, first_record_per_film
SELECT * EXCLUDE (file_no, record_pos)
FROM updated_catalog_rows
WHERE file_no IS NULL AND record_pos IN (SELECT record_pos FROM first_record_per_film)
