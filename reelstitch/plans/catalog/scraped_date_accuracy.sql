-- uses: match_sources, normalize_release_dates
SELECT date_form, count(*) AS n_pairs,
       count(*) FILTER (release_date_wiki = release_date_kaggle) AS n_same_day,
       count(*) FILTER (last_day(release_date_wiki) = last_day(release_date_kaggle)) AS n_same_month,
       count(*) FILTER (year(release_date_wiki) = year(release_date_kaggle)) AS n_same_year
FROM match_sources
JOIN normalize_release_dates USING (record_pos)
WHERE NOT rejected AND release_date_wiki IS NOT NULL AND release_date_kaggle IS NOT NULL
GROUP BY date_form
