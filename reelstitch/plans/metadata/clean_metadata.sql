-- uses: audit_metadata_casts
SELECT * EXCLUDE (adult) REPLACE (
    try_cast(budget AS BIGINT) AS budget,
    try_cast(popularity AS DOUBLE) AS popularity,
    try_cast(release_date AS DATE) AS release_date,
    try_cast(revenue AS DOUBLE) AS revenue,
    try_cast(runtime AS DOUBLE) AS runtime,
    try_cast(vote_average AS DOUBLE) AS vote_average,
    try_cast(vote_count AS DOUBLE) AS vote_count
)
FROM film_metadata
WHERE adult = 'False' AND line_no NOT IN (SELECT line_no FROM audit_metadata_casts)
