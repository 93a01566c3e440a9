-- uses: keyed_catalog
SELECT kaggle_id, credit_role,
       regexp_replace(item, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS person,
       min(place)::INTEGER AS billing
FROM (
    SELECT kaggle_id, credit_role, unnest(items) AS item, generate_subscripts(items, 1) AS place
    FROM keyed_catalog
    UNPIVOT (items FOR credit_role IN (director, writers, producers, starring, cinematography, editors, composers))
)
WHERE left(person, 1) NOT IN ('', '[', '(')
GROUP BY kaggle_id, credit_role, person
