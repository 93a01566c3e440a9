-- The money cells of film pages with their dollar value. RE2 cannot look ahead, so the white space
-- before a scale word becomes the character 1, which a grouped amount must not be followed by.
-- uses: film_cells
WITH collapsed AS (
    SELECT *, regexp_replace(cell_text, '(?m)\$.*[-–—]([^a-z\n]|$)', '$\1', 'g') AS collapsed_text
    FROM film_cells
    WHERE field_name IN ('Box office', 'Budget') AND cell_text IS NOT NULL
), found AS (
    SELECT *, regexp_extract(
        regexp_replace(
            CASE field_name
                WHEN 'Budget' THEN regexp_replace(collapsed_text, '\[[0-9]+\][\t-\r\x85\pZ]*', '', 'g')
                ELSE collapsed_text
            END,
            '(?i)[\t-\r\x85\pZ]([mb]illion)', chr(1) || '\1', 'g'
        ),
        '(?i)\$[\t-\r\x85\pZ]*(?:([0-9]+\.?[0-9]*)[\x01\t-\r\x85\pZ]*([mb])illi?on'
            || '|([0-9]{1,3}(?:[,.][0-9]{3})+)(?:[^\x01]|$))',
        ['number', 'scale', 'grouped']
    ) AS amount
    FROM collapsed
)
SELECT * EXCLUDE (amount),
       nullif(CASE lower(amount.scale)
           WHEN 'm' THEN try_cast(amount.number AS DOUBLE) * 1e6
           WHEN 'b' THEN try_cast(amount.number AS DOUBLE) * 1e9
           ELSE try_cast(replace(amount.grouped, ',', '') AS DOUBLE)
       END, 'Infinity') AS dollars
FROM found
