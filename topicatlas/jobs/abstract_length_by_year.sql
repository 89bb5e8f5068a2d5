-- Code-point lengths of first-per-title abstracts per filled year.
SELECT year, count(*) AS documents, min(n) AS min_chars, max(n) AS max_chars, avg(n) AS mean_chars,
       count(*) FILTER (WHERE n > 10000) AS over_10k
FROM (
  SELECT CAST(trunc(coalesce(CASE WHEN CAST(years AS VARCHAR) = 'nan' THEN NULL ELSE years END, 0)) AS BIGINT) AS year,
         CAST(length(abstract) AS BIGINT) AS n
  FROM (SELECT *, row_number() OVER (PARTITION BY title ORDER BY row_id) AS rn FROM abstract_meta)
  WHERE rn = 1 AND abstract IS NOT NULL
)
GROUP BY year
