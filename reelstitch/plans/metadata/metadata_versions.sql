-- Each film's starting row and its valid changes, removals included.
-- uses: clean_metadata, ingest_metadata_csv, refused_metadata_values
(
    SELECT *, NULL::TIMESTAMP AS exported_at, false AS is_removal
    FROM clean_metadata
    WHERE id IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY id)
)
UNION ALL BY NAME
SELECT * EXCLUDE (adult) REPLACE (
    try_cast(id AS BIGINT) AS id,
    try_cast(budget AS BIGINT) AS budget,
    try_cast(popularity AS DOUBLE) AS popularity,
    try_cast(release_date AS DATE) AS release_date,
    try_cast(revenue AS DOUBLE) AS revenue,
    try_cast(runtime AS DOUBLE) AS runtime,
    try_cast(vote_average AS DOUBLE) AS vote_average,
    try_cast(vote_count AS DOUBLE) AS vote_count
), adult = 'True' AS is_removal
FROM ingest_metadata_csv AS delivered
WHERE regexp_full_match(delivered.id, ' *[+-]?[0-9]+ *')
  AND try_cast(delivered.id AS BIGINT) IS NOT NULL
  AND (adult = 'True' OR adult = 'False' AND line_no NOT IN (
      SELECT line_no FROM refused_metadata_values WHERE is_delivered
  ))
