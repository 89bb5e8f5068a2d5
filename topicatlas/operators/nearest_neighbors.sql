-- The five nearest other documents of every growth-map document with both
-- coordinates, by Euclidean distance, ties by neighbour title.  Reads a
-- relation named growth_map.
SELECT title, CAST(rank AS BIGINT) AS rank, neighbor, distance FROM (
  SELECT a.title, b.title AS neighbor,
         sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance,
         row_number() OVER (
           PARTITION BY a.title
           ORDER BY sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)), b.title
         ) AS rank
  FROM growth_map a JOIN growth_map b ON a.title IS DISTINCT FROM b.title
  WHERE a.x IS NOT NULL AND a.y IS NOT NULL AND b.x IS NOT NULL AND b.y IS NOT NULL
) WHERE rank <= 5
