-- uses: clean_metadata
SELECT key_name, key_value, sum(n_copies)::BIGINT AS n_rows, count(*) AS n_versions,
       min(first_line_no) AS first_line_no
FROM (
    SELECT unnest(['id', 'imdb_id']) AS key_name, unnest([id::VARCHAR, imdb_id]) AS key_value,
           n_copies, first_line_no
    FROM (
        SELECT * EXCLUDE (line_no), count(*) AS n_copies, min(line_no) AS first_line_no
        FROM clean_metadata
        GROUP BY ALL
    )
)
WHERE key_value IS NOT NULL
GROUP BY key_name, key_value
HAVING n_rows > 1
