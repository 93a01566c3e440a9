-- DuckDB counts edits in bytes, so each letter of a pair first becomes a one-byte character.
-- uses: unmatched_films
WITH plain AS (
    SELECT source_name, row_no, year(release_date) AS release_year,
           regexp_extract_all(lower(regexp_extract(title, '^[^(]*')), '[\pL\p{Nd}]') AS letters
    FROM unmatched_films
    WHERE len(letters) > 0
), near AS (
    SELECT page.row_no AS record_pos, line.row_no AS line_no, page.letters AS a, line.letters AS b,
           list_sort(list_distinct(a || b)) AS alphabet,
           abs(page.release_year - line.release_year)::INTEGER AS year_gap
    FROM plain AS page
    JOIN plain AS line
      ON abs(page.release_year - line.release_year) <= 1 AND abs(len(page.letters) - len(line.letters)) <= 1
    WHERE page.source_name = 'scraped' AND line.source_name = 'metadata'
), measured AS (
    SELECT record_pos, line_no, levenshtein(
        array_to_string(list_transform(a, lambda c: chr(list_position(alphabet, c))), ''),
        array_to_string(list_transform(b, lambda c: chr(list_position(alphabet, c))), '')
    )::INTEGER AS title_distance, year_gap
    FROM near
)
SELECT *, count(*) OVER (PARTITION BY record_pos) AS n_candidates
FROM measured
WHERE title_distance <= 1
QUALIFY row_number() OVER (PARTITION BY record_pos ORDER BY title_distance, year_gap, line_no) = 1
