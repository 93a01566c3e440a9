SELECT line_no, delivered_on, try_cast(f[1] AS BIGINT) AS user_id, try_cast(f[2] AS BIGINT) AS movie_id,
       try_cast(f[3] AS DOUBLE) AS rating, try_cast(f[4] AS BIGINT) AS rated_epoch
FROM (
    SELECT *, list_transform(
        list_transform(
            regexp_extract_all(csv_text || ',', '((?:"[^"]*")+|[^,]*),', 1),
            lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
        ),
        lambda field: CASE WHEN field NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null') THEN field END
    ) AS f
    FROM rating_lines
    WHERE csv_text NOT IN ('', 'userId,movieId,rating,timestamp')
)
WHERE len(f) <= 4
  AND list_bool_and(list_transform([f[1], f[2], f[4]], lambda field:
      field IS NULL
      OR regexp_full_match(field, ' *[+-]?[0-9]+ *') AND try_cast(field AS BIGINT) IS NOT NULL
  ))
  AND (f[3] IS NULL
      OR regexp_full_match(f[3], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
      AND isfinite(try_cast(f[3] AS DOUBLE)))
