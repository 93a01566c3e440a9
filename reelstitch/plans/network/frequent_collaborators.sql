-- uses: cast_members
SELECT a.person AS person_a, b.person AS person_b, count(*) AS n_films,
       min(release_date) AS first_release, max(release_date) AS last_release
FROM cast_members AS a
JOIN cast_members AS b USING (kaggle_id)
JOIN keyed_catalog USING (kaggle_id)
WHERE a.person < b.person
GROUP BY person_a, person_b
HAVING n_films >= 2
