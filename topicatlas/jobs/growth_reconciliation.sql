-- Delivered per-topic counts beside the counts derived from the map.
WITH d AS (SELECT * FROM period_counts WHERE topic_id IS NOT NULL)
SELECT coalesce(t.topic_id, d.topic_id) AS topic_id,
       t.past_count AS stored_past, t.present_count AS stored_present,
       coalesce(d.past_count, 0) AS derived_past, coalesce(d.present_count, 0) AS derived_present,
       coalesce(t.past_count = coalesce(d.past_count, 0) AND t.present_count = coalesce(d.present_count, 0), false) AS agrees
FROM topic_counts t
FULL JOIN d ON t.topic_id = d.topic_id
