-- Growth-map documents per first-point topic and trimmed, lower-cased session type.
WITH r AS (
  SELECT f.topic_id, lower(trim(g.session_type)) AS session_type
  FROM growth_map g JOIN first_per_title f ON g.title IS NOT DISTINCT FROM f.title
)
SELECT topic_id, session_type, count(*) AS documents,
       count(*) / sum(count(*)) OVER (PARTITION BY topic_id) AS share
FROM r GROUP BY topic_id, session_type
