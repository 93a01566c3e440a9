-- uses: metadata_versions
SELECT id, * EXCLUDE (id, line_no, is_removal)
FROM metadata_versions
QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC NULLS LAST, line_no DESC) = 1
    AND NOT is_removal
