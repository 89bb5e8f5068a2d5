-- Submissions connected by abstracts that share 80% of their five-word phrases.
WITH RECURSIVE texts AS (
  SELECT sub_id, string_split(trim(regexp_replace(lower(abstract), '[\t-\r\x1c-\x1f\x85\p{Z}]+', ' ', 'g')), ' ') AS w
  FROM submissions
), places AS (
  SELECT sub_id, w, unnest(range(1, len(w) - 3)) AS i FROM texts
), shingles AS (
  SELECT DISTINCT sub_id, array_to_string(w[i:i + 4], ' ') AS shingle FROM places
), sizes AS (
  SELECT sub_id, count(*) AS n FROM shingles GROUP BY sub_id
), shared AS (
  SELECT a.sub_id AS a, b.sub_id AS b, count(*) AS n
  FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.sub_id <> b.sub_id GROUP BY ALL
), links AS (
  SELECT s.a, s.b FROM shared s JOIN sizes x ON x.sub_id = s.a JOIN sizes y ON y.sub_id = s.b
  WHERE 5 * s.n >= 4 * (x.n + y.n - s.n)
), reached AS (
  SELECT sub_id AS a, sub_id AS b FROM submissions
  UNION
  SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a
), studies AS (
  SELECT a AS sub_id, min(b) AS study_id FROM reached GROUP BY a
)
SELECT sub_id, study_id, count(*) OVER study AS versions, min(year) OVER study AS first_year
FROM studies JOIN submissions USING (sub_id) WINDOW study AS (PARTITION BY study_id)
