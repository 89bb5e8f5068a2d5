-- Filled topic id and its decimal text padded with zeros to two characters.
SELECT row_ord, coalesce(topic_id, 0) AS topic_id, printf('%02d', coalesce(topic_id, 0)) AS topic_code
FROM map_points
