-- Rows per facet value over all metadata rows: the filled year as text
-- ('0' when missing) and the session type as stored (null kept).
SELECT 'year' AS facet,
       CAST(CAST(trunc(coalesce(CASE WHEN CAST(years AS VARCHAR) = 'nan' THEN NULL ELSE years END, 0)) AS BIGINT) AS VARCHAR) AS value,
       count(*) AS rows
FROM abstract_meta GROUP BY 2
UNION ALL
SELECT 'session_type' AS facet, session_type AS value, count(*) AS rows
FROM abstract_meta GROUP BY 2
