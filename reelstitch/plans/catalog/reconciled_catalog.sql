-- uses: catalog_rows
SELECT * EXCLUDE (line_no) FROM catalog_rows
