SELECT column_name, count(*) AS n_rows, count(*) - count(value) AS n_null,
       count(DISTINCT value) AS n_distinct, count(number) AS n_numeric,
       min(number) AS min_number, max(number) AS max_number
FROM (
    SELECT *, CASE
        WHEN regexp_full_match(value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
             AND isfinite(try_cast(value AS DOUBLE))
        THEN value::DOUBLE
    END AS number
    FROM (SELECT * REPLACE (id::VARCHAR AS id) FROM film_metadata)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
)
GROUP BY column_name
