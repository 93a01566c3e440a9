-- uses: match_sources
SELECT source_name, row_no, imdb_id, title, release_date,
       CASE WHEN bool_and(rejected) THEN 'rejected' ELSE 'no_partner' END AS reason
FROM (
    SELECT 'scraped' AS source_name, record_pos AS row_no, own.imdb_id, title, release_date, rejected
    FROM clean_scraped_records AS own LEFT JOIN match_sources USING (record_pos)
    UNION ALL
    SELECT 'metadata', line_no, own.imdb_id, title, release_date, rejected
    FROM clean_metadata AS own LEFT JOIN match_sources USING (line_no)
)
GROUP BY source_name, row_no, imdb_id, title, release_date
HAVING bool_and(rejected) IS NOT FALSE
