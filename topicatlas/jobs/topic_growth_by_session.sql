-- Growth-map documents per first-point topic and trimmed, lower-cased
-- session type, in 2019 and 2023, and their difference.
SELECT topic_id, session_type, past_count, present_count, present_count - past_count AS growth
FROM (
  SELECT f.topic_id, lower(trim(g.session_type)) AS session_type,
         count(*) FILTER (WHERE g.year = 2019) AS past_count,
         count(*) FILTER (WHERE g.year = 2023) AS present_count
  FROM growth_map g JOIN first_per_title f ON g.title IS NOT DISTINCT FROM f.title
  GROUP BY 1, 2
)
