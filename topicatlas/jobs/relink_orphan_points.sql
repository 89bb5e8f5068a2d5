-- For each point without metadata the row whose abstract shares most five-word phrases, from 80% on.
WITH texts AS (
  SELECT 0 AS side, row_ord AS id, abstract FROM map_points p
  WHERE NOT EXISTS (SELECT 1 FROM abstract_meta m WHERE m.title IS NOT DISTINCT FROM p.title)
  UNION ALL SELECT 1, row_id, abstract FROM abstract_meta
), split AS (
  SELECT side, id, string_split(trim(regexp_replace(lower(abstract), '[\t-\r\x1c-\x1f\x85\p{Z}]+', ' ', 'g')), ' ') AS w FROM texts
), places AS (
  SELECT side, id, w, unnest(range(1, len(w) - 3)) AS i FROM split
), shingles AS (
  SELECT DISTINCT side, id, array_to_string(w[i:i + 4], ' ') AS shingle FROM places
), sizes AS (
  SELECT side, id, count(*) AS n FROM shingles GROUP BY ALL
), shared AS (
  SELECT a.id AS a, b.id AS b, count(*) AS n
  FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.side = 0 AND b.side = 1 GROUP BY ALL
), scored AS (
  SELECT a, b, s.n / (x.n + y.n - s.n) AS similarity
  FROM shared s JOIN sizes x ON x.side = 0 AND x.id = s.a JOIN sizes y ON y.side = 1 AND y.id = s.b
  WHERE 5 * s.n >= 4 * (x.n + y.n - s.n)
), best AS (
  SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b) = 1
)
SELECT t.id AS row_ord, b.b AS row_id, m.title AS metadata_title, b.similarity
FROM texts t LEFT JOIN best b ON b.a = t.id LEFT JOIN abstract_meta m ON m.row_id = b.b WHERE t.side = 0
