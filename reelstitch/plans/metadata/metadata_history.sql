-- uses: metadata_versions
WITH states AS (
    SELECT *, CASE WHEN NOT is_removal THEN (title, budget, revenue, runtime) END AS state
    FROM metadata_versions
    QUALIFY line_no = max(line_no) OVER (PARTITION BY id, exported_at)
), turns AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY exported_at NULLS FIRST)
)
SELECT id, (count(state) OVER timeline)::INTEGER AS version_no, title, budget, revenue, runtime,
       exported_at AS valid_from, lead(exported_at) OVER timeline AS valid_to
FROM turns
WINDOW timeline AS (PARTITION BY id ORDER BY exported_at NULLS FIRST)
QUALIFY NOT is_removal
