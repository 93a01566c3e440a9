SELECT line_no, exported_at,
       f[1] AS adult, f[2] AS belongs_to_collection, f[3] AS budget, f[4] AS genres, f[5] AS id,
       f[6] AS imdb_id, f[7] AS original_language, f[8] AS original_title, f[9] AS overview,
       f[10] AS popularity, f[11] AS production_companies, f[12] AS production_countries,
       f[13] AS release_date, f[14] AS revenue, f[15] AS runtime, f[16] AS spoken_languages,
       f[17] AS tagline, f[18] AS title, f[19] AS video, f[20] AS vote_average, f[21] AS vote_count
FROM (
    SELECT *, list_transform(
        list_transform(
            regexp_extract_all(csv_text || ',', '((?:"[^"]*")+|[^,]*),', 1),
            lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
        ),
        lambda field: CASE WHEN field NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null') THEN field END
    ) AS f
    FROM metadata_lines
    WHERE csv_text NOT IN (
        '',
        'adult,belongs_to_collection,budget,genres,id,imdb_id,original_language,original_title,'
            || 'overview,popularity,production_companies,production_countries,release_date,revenue,'
            || 'runtime,spoken_languages,tagline,title,video,vote_average,vote_count'
    )
)
WHERE len(f) <= 21
