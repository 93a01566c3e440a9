-- uses: keyed_catalog, updated_catalog_rows, film_pages
WITH newest AS (
    SELECT * FROM film_pages
    QUALIFY row_number() OVER (PARTITION BY imdb_id ORDER BY file_no DESC NULLS LAST, record_pos) = 1
), refreshed AS (
    SELECT updated.* EXCLUDE (file_no, record_pos)
    FROM updated_catalog_rows AS updated
    JOIN newest
      ON updated.record_pos = newest.record_pos AND updated.file_no IS NOT DISTINCT FROM newest.file_no
), compared AS (
    SELECT kaggle_id, was, now
    FROM (SELECT kaggle_id, to_json(keyed_catalog) AS was FROM keyed_catalog)
    FULL JOIN (SELECT kaggle_id, to_json(refreshed) AS now FROM refreshed) USING (kaggle_id)
)
SELECT kaggle_id,
       CASE WHEN was IS NULL THEN 'added' WHEN now IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       CASE WHEN change_type = 'changed' THEN list_filter(json_keys(was), lambda name: CASE
           WHEN json_type(was, name) = 'DOUBLE' AND json_type(now, name) = 'DOUBLE' THEN
               abs((was ->> name)::DOUBLE - (now ->> name)::DOUBLE)
                   > 1e-12 * greatest(abs((was ->> name)::DOUBLE), abs((now ->> name)::DOUBLE))
           ELSE (was ->> name) IS DISTINCT FROM (now ->> name)
       END) ELSE [] END AS changed_columns,
       coalesce(now, was) ->> 'title' AS title
FROM compared
WHERE change_type <> 'changed' OR len(changed_columns) > 0
