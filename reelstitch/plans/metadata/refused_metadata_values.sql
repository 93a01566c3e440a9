-- The values that strict conversion refuses, in the snapshot and in the later deliveries.
-- uses: ingest_metadata_csv
SELECT *
FROM (
    SELECT false AS is_delivered, line_no, adult,
           budget, popularity, release_date, revenue, runtime, vote_average, vote_count
    FROM film_metadata
    UNION ALL
    SELECT true, line_no, adult,
           budget, popularity, release_date, revenue, runtime, vote_average, vote_count
    FROM ingest_metadata_csv
) UNPIVOT INCLUDE NULLS (
    raw_value FOR column_name IN (budget, popularity, release_date, revenue, runtime, vote_average, vote_count)
)
WHERE NOT CASE
    WHEN raw_value IS NULL THEN column_name <> 'budget'
    WHEN column_name = 'budget' THEN
        regexp_full_match(raw_value, ' *[+-]?[0-9]+ *') AND try_cast(raw_value AS BIGINT) IS NOT NULL
    WHEN column_name = 'release_date' THEN
        regexp_full_match(raw_value, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
        AND coalesce(year(try_cast(raw_value AS DATE)) > 0, false)
    ELSE
        regexp_full_match(raw_value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND coalesce(isfinite(try_cast(raw_value AS DOUBLE)), false)
END
