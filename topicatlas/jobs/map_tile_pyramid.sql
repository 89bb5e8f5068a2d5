-- Growth-map tiles of side 256 / 2^z over [-128, 128) at levels 0 to 4.
SELECT z, tx, ty, count(*) AS documents, avg(growth) AS mean_growth, min(title) AS sample_title
FROM (
  SELECT CAST(l.z AS BIGINT) AS z,
         CAST(least(floor((greatest(g.x, -128) + 128) / (256 / pow(2, l.z))), pow(2, l.z) - 1) AS BIGINT) AS tx,
         CAST(least(floor((greatest(g.y, -128) + 128) / (256 / pow(2, l.z))), pow(2, l.z) - 1) AS BIGINT) AS ty,
         g.growth, g.title
  FROM growth_map g, range(5) l(z)
  WHERE g.x IS NOT NULL AND g.y IS NOT NULL
)
GROUP BY z, tx, ty
