-- Distinct metadata titles equal to no point title (null matching null).
SELECT title, count(*) AS rows, min(row_id) AS first_row_id FROM abstract_meta m
WHERE NOT EXISTS (SELECT 1 FROM map_points p WHERE p.title IS NOT DISTINCT FROM m.title)
GROUP BY title
