-- Topic-map rows as seven display text fields.
SELECT topic_key AS cluster, CAST(year AS VARCHAR) AS year, session_title, topic_name AS cluster_name,
       session_type, title AS abstract_title, abstract
FROM topic_map
