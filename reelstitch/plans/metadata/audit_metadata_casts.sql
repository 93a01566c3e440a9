-- uses: refused_metadata_values
SELECT line_no, column_name, raw_value,
       CASE WHEN raw_value IS NULL THEN 'missing' ELSE 'unreadable' END AS reason,
       adult IS NOT DISTINCT FROM 'False' AS blocks_load
FROM refused_metadata_values
WHERE NOT is_delivered
