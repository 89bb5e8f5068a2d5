-- The topic map: every point paired with every metadata row of the same
-- title (null matching null) and with every names row of its (title, topic),
-- null topic ids read as 0.
SELECT
  CASE WHEN CAST(p.x AS VARCHAR) = 'nan' THEN NULL ELSE p.x END AS x,
  CASE WHEN CAST(p.y AS VARCHAR) = 'nan' THEN NULL ELSE p.y END AS y,
  printf('%02d', coalesce(p.topic_id, 0)) AS topic_code,
  p.topic_key,
  CAST(trunc(coalesce(CASE WHEN CAST(m.years AS VARCHAR) = 'nan' THEN NULL ELSE m.years END, 0)) AS BIGINT) AS year,
  coalesce(n.topic_name, 'Topic ' || CAST(coalesce(p.topic_id, 0) AS VARCHAR)) AS topic_name,
  m.title,
  m.abstract,
  m.session_title,
  m.session_type
FROM map_points p
JOIN abstract_meta m ON p.title IS NOT DISTINCT FROM m.title
LEFT JOIN topic_names n
  ON p.title IS NOT DISTINCT FROM n.title
 AND coalesce(p.topic_id, 0) = coalesce(n.topic_id, 0)
