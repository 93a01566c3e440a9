-- DuckDB counts edits in bytes, so each letter of a pair first becomes a one-byte character.
-- uses: match_sources
WITH plain AS (
    SELECT *,
           regexp_extract_all(lower(regexp_extract(title_wiki, '^[^(]*')), '[\pL\p{Nd}]') AS a,
           regexp_extract_all(lower(regexp_extract(title_kaggle, '^[^(]*')), '[\pL\p{Nd}]') AS b,
           list_sort(list_distinct(a || b)) AS alphabet
    FROM match_sources
    WHERE NOT rejected
)
SELECT record_pos, line_no, imdb_id, title_wiki, title_kaggle,
       CASE WHEN len(a) > 0 AND len(b) > 0 THEN levenshtein(
           array_to_string(list_transform(a, lambda c: chr(list_position(alphabet, c))), ''),
           array_to_string(list_transform(b, lambda c: chr(list_position(alphabet, c))), '')
       )::INTEGER END AS title_distance,
       abs(year(release_date_wiki) - year(release_date_kaggle))::INTEGER AS year_gap
FROM plain
WHERE 2 * title_distance > greatest(len(a), len(b)) OR year_gap > 2
