-- uses: zero_fill_provenance
SELECT measure_name,
       count(*) FILTER (in_metadata AND in_scrape) AS n_both,
       count(*) FILTER (in_metadata AND NOT in_scrape) AS n_metadata_only,
       count(*) FILTER (NOT in_metadata AND in_scrape) AS n_scraped_only,
       count(*) FILTER (NOT in_metadata AND NOT in_scrape) AS n_neither,
       count(*) FILTER (
           in_metadata AND in_scrape
           AND 10 * abs(round(metadata_value) - round(scraped_value)) > round(metadata_value)
       ) AS n_conflict,
       nullif(corr(metadata_value, scraped_value) FILTER (in_metadata AND in_scrape), 'NaN') AS correlation
FROM (SELECT unnest(['runtime', 'budget', 'revenue']) AS measure_name)
LEFT JOIN (
    SELECT *, (metadata_value > 0) IS TRUE AS in_metadata, (scraped_value > 0) IS TRUE AS in_scrape
    FROM zero_fill_provenance
) USING (measure_name)
GROUP BY measure_name
