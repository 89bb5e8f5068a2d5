-- Least and greatest coordinates of the growth map and the points having both.
SELECT min(x) AS x_min, max(x) AS x_max, min(y) AS y_min, max(y) AS y_max,
       count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS points
FROM growth_map
