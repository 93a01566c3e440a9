-- uses: catalog_rows
SELECT * EXCLUDE (line_no)
FROM catalog_rows
WHERE kaggle_id IS NOT NULL AND imdb_id IS NOT NULL
QUALIFY line_no = min(line_no) OVER (PARTITION BY kaggle_id)
