-- Mean position and root mean squared distance from it per topic.
WITH p AS (
  SELECT topic_id, x, y FROM map_points
  WHERE x IS NOT NULL AND y IS NOT NULL AND CAST(x AS VARCHAR) <> 'nan' AND CAST(y AS VARCHAR) <> 'nan'
), c AS (
  SELECT topic_id, count(*) AS points, avg(x) AS cx, avg(y) AS cy FROM p GROUP BY topic_id
)
SELECT c.topic_id, c.points, c.cx, c.cy,
       sqrt(avg((p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy))) AS spread
FROM p JOIN c ON p.topic_id IS NOT DISTINCT FROM c.topic_id
GROUP BY c.topic_id, c.points, c.cx, c.cy
