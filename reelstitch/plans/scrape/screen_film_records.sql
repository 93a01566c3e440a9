SELECT record_pos,
       CASE WHEN keys IS NULL THEN 'malformed'
            WHEN NOT list_has_any(keys, ['Director', 'Directed by']) THEN 'no_director'
            WHEN NOT list_contains(keys, 'imdb_link') THEN 'no_link'
            WHEN list_contains(keys, 'No. of episodes') THEN 'series'
            ELSE 'film'
       END AS verdict
FROM (
    SELECT record_pos,
           CASE WHEN NOT json_valid(record_json) THEN NULL
                WHEN json_type(record_json) = 'OBJECT' THEN json_keys(record_json)
           END AS keys
    FROM scraped_films
)
