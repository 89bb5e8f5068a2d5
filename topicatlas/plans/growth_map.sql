-- The growth map: per distinct point title, the first point, first metadata
-- row and first cluster label (null titles matching), with topic growth.
WITH p AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY title ORDER BY row_ord) AS rn FROM map_points
  ) WHERE rn = 1
), m AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY title ORDER BY row_id) AS rn FROM abstract_meta
  ) WHERE rn = 1
), c AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY title ORDER BY row_ord) AS rn FROM cluster_labels
  ) WHERE rn = 1
)
SELECT
  CASE WHEN CAST(p.x AS VARCHAR) = 'nan' THEN NULL ELSE round_even(p.x * 10000, 0) / 10000 + 0.0 END AS x,
  CASE WHEN CAST(p.y AS VARCHAR) = 'nan' THEN NULL ELSE round_even(p.y * 10000, 0) / 10000 + 0.0 END AS y,
  coalesce(c.cluster_label, 'Unknown Cluster') AS cluster_label,
  p.title,
  m.session_title,
  m.session_type,
  CAST(coalesce(tc.present_count - tc.past_count, 0) AS BIGINT) AS growth,
  CAST(trunc(CASE WHEN CAST(m.years AS VARCHAR) = 'nan' THEN NULL ELSE m.years END) AS BIGINT) AS year,
  trim(regexp_replace(p.abstract, '[\t-\r\x1c-\x1f\x85\p{Z}]+', ' ', 'g')) AS abstract
FROM p
LEFT JOIN m ON p.title IS NOT DISTINCT FROM m.title
LEFT JOIN c ON p.title IS NOT DISTINCT FROM c.title
LEFT JOIN topic_counts tc ON tc.topic_id = p.topic_id
