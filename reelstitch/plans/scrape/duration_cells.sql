-- The running time cells of film pages with their minutes.
-- uses: film_cells
SELECT * EXCLUDE (hit),
       nullif(
           60 * coalesce(try_cast(hit.hours AS DOUBLE), 0)
               + coalesce(try_cast(hit.rest AS DOUBLE), try_cast(hit.minutes AS DOUBLE), 0),
           'Infinity'
       ) AS running_time
FROM (
    SELECT *, regexp_extract(
        cell_text,
        replace('([0-9]+)_ho?u?r?s?_([0-9]*)|([0-9]+)_m', '_', '[\t-\r\x85\pZ]*'),
        ['hours', 'rest', 'minutes']
    ) AS hit
    FROM film_cells
    WHERE merged_name = 'Running time' AND spelling_rank = 1 AND cell_text IS NOT NULL
)
