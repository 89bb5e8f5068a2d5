-- Growth-map documents and growth per 5 x 5 cell.
SELECT CAST(floor(x / 5) AS BIGINT) AS cx, CAST(floor(y / 5) AS BIGINT) AS cy,
       count(*) AS documents, avg(growth) AS mean_growth, max(growth) AS max_growth
FROM growth_map WHERE x IS NOT NULL AND y IS NOT NULL
GROUP BY 1, 2
