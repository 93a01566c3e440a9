-- The release date cells of film pages with their date and its form.
-- uses: film_cells
WITH found AS (
    SELECT *, regexp_extract(
        cell_text,
        replace(replace(
            '(MONTH_[1-3][0-9],_[0-9]{4})|([0-9]{4}.[01][0-9].[1-3][0-9])|(MONTH_[0-9]{4})|([0-9]{4})',
            'MONTH', '(?:January|February|March|April|May|June|July|August|September|October|November|December)'),
            '_', '[\t-\r\x85\pZ]'),
        ['in_full', 'in_digits', 'with_month', 'only_year']
    ) AS hit
    FROM film_cells
    WHERE merged_name = 'Release date' AND spelling_rank = 1 AND cell_text IS NOT NULL
), dated AS (
    SELECT * EXCLUDE (hit),
           CASE WHEN hit.in_full <> '' THEN 'full' WHEN hit.in_digits <> '' THEN 'numeric'
                WHEN hit.with_month <> '' THEN 'month' WHEN hit.only_year <> '' THEN 'year'
           END AS date_form,
           coalesce(
               try_strptime(regexp_replace(hit.in_full, '\W+', '/', 'g'), '%B/%d/%Y'),
               try_strptime(
                   hit.in_digits[1:4] || '/' || hit.in_digits[6:7] || '/' || hit.in_digits[9:10],
                   '%Y/%m/%d'
               ),
               try_strptime(regexp_replace(hit.with_month, '\W+', '/'), '%B/%Y'),
               try_strptime(nullif(hit.only_year, ''), '%Y')
           )::DATE AS any_date
    FROM found
)
SELECT * EXCLUDE (any_date), CASE WHEN year(any_date) > 0 THEN any_date END AS release_date
FROM dated
