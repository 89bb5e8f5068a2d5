-- Each outlier with the topic of its nearest point that has one.
WITH others AS (
  SELECT * FROM map_points WHERE topic_id <> -1 AND isfinite(x) AND isfinite(y)
), pairs AS (
  SELECT o.row_ord, p.topic_id, p.row_ord AS neighbor_ord, sqrt((o.x - p.x) * (o.x - p.x) + (o.y - p.y) * (o.y - p.y)) AS distance
  FROM map_points o JOIN others p ON o.topic_id = -1 AND isfinite(o.x) AND isfinite(o.y)
), nearest AS (
  SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY row_ord ORDER BY distance, neighbor_ord) = 1
)
SELECT o.row_ord, n.topic_id, n.neighbor_ord, n.distance
FROM map_points o LEFT JOIN nearest n ON o.row_ord = n.row_ord WHERE o.topic_id = -1
