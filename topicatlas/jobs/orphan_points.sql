-- Points whose title equals no metadata title (null matching null).
SELECT row_ord, title, topic_id FROM map_points p
WHERE NOT EXISTS (SELECT 1 FROM abstract_meta m WHERE m.title IS NOT DISTINCT FROM p.title)
