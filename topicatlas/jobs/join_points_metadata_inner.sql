-- Every point paired with every metadata row of the same title (null
-- matching null); the metadata's title and abstract win, NaN read as null.
SELECT p.row_ord, m.row_id, m.title, m.abstract,
       CASE WHEN CAST(p.x AS VARCHAR) = 'nan' THEN NULL ELSE p.x END AS x,
       CASE WHEN CAST(p.y AS VARCHAR) = 'nan' THEN NULL ELSE p.y END AS y,
       p.topic_id, p.topic_key,
       CASE WHEN CAST(m.years AS VARCHAR) = 'nan' THEN NULL ELSE m.years END AS years,
       m.session_title, m.session_type
FROM map_points p
JOIN abstract_meta m ON p.title IS NOT DISTINCT FROM m.title
