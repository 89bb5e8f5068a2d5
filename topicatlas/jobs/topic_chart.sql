-- The topic map under the names that a chart uses.
SELECT x, y, title AS abstract_title, topic_code AS topic, topic_name AS cluster, year, session_title, session_type
FROM topic_map
