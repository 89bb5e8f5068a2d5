-- Raw growth clamped to [-25, 25] and placed on a 0-1 scale.
SELECT topic_id, growth,
       CASE WHEN growth IS NULL THEN NULL WHEN growth < -25 THEN -25 WHEN growth > 25 THEN 25 ELSE growth END AS clamped,
       CASE WHEN growth IS NULL THEN NULL
            ELSE ((CASE WHEN growth < -25 THEN -25 WHEN growth > 25 THEN 25 ELSE growth END) + 25) / 50.0 END AS position
FROM (SELECT topic_id, present_count - past_count AS growth FROM topic_counts)
