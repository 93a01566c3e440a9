-- uses: film_cells, first_record_per_film
SELECT *, 10 * n_null < 9 * n_rows AS kept
FROM (
    SELECT column_name, (SELECT count(*) FROM first_record_per_film) AS n_rows,
           (SELECT count(*) FROM first_record_per_film) - count(DISTINCT record_pos) FILTER (
               is_filled AND record_pos IN (SELECT record_pos FROM first_record_per_film)
           ) AS n_null
    FROM (
        SELECT record_pos,
               CASE WHEN is_alternate_title THEN 'alt_titles' ELSE merged_name END AS column_name,
               is_alternate_title OR cell_kind IS NOT NULL AS is_filled
        FROM film_cells
        WHERE file_no IS NULL AND spelling_rank = 1 AND field_name <> 'imdb_id'
        UNION ALL
        SELECT record_pos, 'imdb_id', imdb_id IS NOT NULL FROM first_record_per_film
    )
    GROUP BY column_name
)
