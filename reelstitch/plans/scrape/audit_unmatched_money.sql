-- uses: first_record_per_film, money_cells
SELECT record_pos, field_name, imdb_id,
       CASE field_name WHEN 'Budget' THEN collapsed_text ELSE cell_text END AS tested_text
FROM money_cells
WHERE file_no IS NULL
  AND record_pos IN (SELECT record_pos FROM first_record_per_film)
  AND NOT regexp_matches(tested_text, '(?i)\$[\t-\r\x85\pZ]*[0-9]+\.?[0-9]*[\t-\r\x85\pZ]*[mb]illi?on')
  AND NOT regexp_matches(
      regexp_replace(tested_text, '(?i)[\t-\r\x85\pZ][mb]illion', chr(1), 'g'),
      '\$[\t-\r\x85\pZ]*[0-9]{1,3}[,.][0-9]{3}([^\x01]|$)'
  )
