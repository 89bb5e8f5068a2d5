-- Growth-map documents inside the extent zoomed 1.5 times about its centre.
WITH e AS (SELECT min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1 FROM growth_map)
SELECT g.* FROM growth_map g, e
WHERE g.x >= (e.x0 + e.x1) / 2 - (e.x1 - e.x0) / 3 AND g.x <= (e.x0 + e.x1) / 2 + (e.x1 - e.x0) / 3
  AND g.y >= (e.y0 + e.y1) / 2 - (e.y1 - e.y0) / 3 AND g.y <= (e.y0 + e.y1) / 2 + (e.y1 - e.y0) / 3
