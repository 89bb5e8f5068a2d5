-- Points without an exact metadata title whose trimmed, space-collapsed,
-- lower-cased title equals that of some metadata title.
WITH m AS (
  SELECT lower(trim(regexp_replace(title, '[\t-\r\x1c-\x1f\x85\p{Z}]+', ' ', 'g'))) AS nf,
         count(DISTINCT title) AS candidates, min(row_id) AS first_row_id
  FROM abstract_meta WHERE title IS NOT NULL GROUP BY 1
)
SELECT p.row_ord, p.title, m.candidates, m.first_row_id
FROM map_points p
JOIN m ON lower(trim(regexp_replace(p.title, '[\t-\r\x1c-\x1f\x85\p{Z}]+', ' ', 'g'))) = m.nf
WHERE p.title IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM abstract_meta a WHERE a.title = p.title)
