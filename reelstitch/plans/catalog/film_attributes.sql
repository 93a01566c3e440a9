-- uses: keyed_catalog
SELECT kaggle_id, attribute_name, quoted[2:-2] AS entry_name, min(place)::INTEGER AS entry_no
FROM (
    SELECT kaggle_id, attribute_name, unnest(entries) AS quoted, generate_subscripts(entries, 1) AS place
    FROM (
        SELECT kaggle_id, attribute_name, list_filter(
            regexp_extract_all(list_text, '''name'': (''[^'']*''|"[^"]*")', 1),
            lambda entry: length(entry) > 2
        ) AS entries
        FROM keyed_catalog
        UNPIVOT (list_text FOR attribute_name IN (
            genres, production_companies, production_countries, spoken_languages, belongs_to_collection
        ))
    )
)
GROUP BY kaggle_id, attribute_name, entry_name
