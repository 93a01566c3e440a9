-- The cells of film pages, each with its canonical key and its rank among that key's spellings.
-- uses: page_cells, film_pages
SELECT cells.*, films.imdb_id, coalesce(canonical, field_name) AS merged_name,
       row_number() OVER (
           PARTITION BY cells.file_no, cells.record_pos, coalesce(canonical, field_name)
           ORDER BY priority
       ) AS spelling_rank,
       field_name IN (
           'Also known as', 'Arabic', 'Cantonese', 'Chinese', 'French', 'Hangul', 'Hebrew',
           'Hepburn', 'Japanese', 'Literally', 'Mandarin', 'McCune-Reischauer', 'Original title',
           'Polish', 'Revised Romanization', 'Romanized', 'Russian', 'Simplified', 'Traditional',
           'Yiddish'
       ) AS is_alternate_title
FROM page_cells AS cells
JOIN film_pages AS films
  ON cells.record_pos = films.record_pos AND cells.file_no IS NOT DISTINCT FROM films.file_no
LEFT JOIN (
    SELECT keys[-1] AS canonical, unnest(keys) AS field_name, generate_subscripts(keys, 1) AS priority
    FROM (VALUES
        (['Theme music composer', 'Music by', 'Composer(s)']),
        (['Country of origin', 'Country']),
        (['Directed by', 'Director']),
        (['Distributed by', 'Distributor']),
        (['Edited by', 'Editor(s)']),
        (['Producer', 'Produced by', 'Producer(s)']),
        (['Productioncompany ', 'Productioncompanies ', 'Production company(s)']),
        (['Released', 'Release Date', 'Original release', 'Release date']),
        (['Length', 'Running time']),
        (['Written by', 'Story by', 'Screenplay by', 'Screen story by', 'Adaptation by', 'Writer(s)'])
    ) AS strongest_first(keys)
) USING (field_name)
