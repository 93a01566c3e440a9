-- uses: match_sources
SELECT *, CASE WHEN metadata_value = 0 THEN scraped_value ELSE metadata_value END AS final_value,
       CASE WHEN final_value IS NULL OR final_value = 0 THEN 'none'
            WHEN metadata_value = 0 THEN 'scraped'
            ELSE 'metadata'
       END AS origin
FROM (
    SELECT line_no, unnest(['runtime', 'budget', 'revenue']) AS measure_name, kaggle_id,
           unnest([runtime, budget_kaggle::DOUBLE, revenue]) AS metadata_value,
           unnest([running_time, budget_wiki, box_office]) AS scraped_value
    FROM match_sources
    JOIN clean_scraped_records USING (record_pos)
    JOIN clean_metadata USING (line_no)
    WHERE NOT rejected
)
