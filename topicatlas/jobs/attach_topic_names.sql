-- Points with every names row of the same (title, topic), null ids as 0.
SELECT p.row_ord, p.title, coalesce(p.topic_id, 0) AS topic_id, n.topic_name
FROM map_points p
LEFT JOIN topic_names n
  ON p.title IS NOT DISTINCT FROM n.title
 AND coalesce(p.topic_id, 0) = coalesce(n.topic_id, 0)
