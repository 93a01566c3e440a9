-- uses: catalog_rows
SELECT video, count(*) AS n_rows, rank() OVER (ORDER BY count(*) DESC) AS frequency_rank
FROM catalog_rows
JOIN clean_metadata USING (line_no)
GROUP BY video
