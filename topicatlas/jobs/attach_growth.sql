-- Each point's topic growth; 0 without a counts row or with a null count.
SELECT p.row_ord, p.topic_id, CAST(coalesce(t.present_count - t.past_count, 0) AS BIGINT) AS growth
FROM map_points p
LEFT JOIN topic_counts t ON t.topic_id = p.topic_id
