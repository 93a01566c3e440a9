-- uses: match_sources, scraped_cells
SELECT coalesce(cell_kind, 'missing') AS cell_kind, coalesce(cell_items, []) AS cell_items,
       count(*) AS n_rows, rank() OVER (ORDER BY count(*) DESC) AS frequency_rank
FROM match_sources
LEFT JOIN (SELECT * FROM scraped_cells WHERE field_name = 'Language') USING (record_pos)
WHERE NOT rejected
GROUP BY 1, 2
