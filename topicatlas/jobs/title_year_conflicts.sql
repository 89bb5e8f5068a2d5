-- Titles whose metadata rows carry two or more distinct years.
SELECT title, count(DISTINCT years) AS years_seen,
       CAST(trunc(arg_min(years, row_id)) AS BIGINT) AS first_year,
       CAST(trunc(arg_max(years, row_id)) AS BIGINT) AS last_year
FROM abstract_meta
WHERE title IS NOT NULL AND years IS NOT NULL AND CAST(years AS VARCHAR) <> 'nan'
GROUP BY title
HAVING count(DISTINCT years) >= 2
