-- Titles with more than one row in a document table, with their distinct rows.
SELECT 'abstract_meta' AS table_name, title, sum(n) AS rows, count(*) AS distinct_rows
FROM (SELECT title, abstract, years, session_title, session_type, count(*) AS n FROM abstract_meta GROUP BY ALL)
GROUP BY title HAVING sum(n) > 1
UNION ALL
SELECT 'map_points', title, sum(n), count(*)
FROM (SELECT title, abstract, x, y, topic_id, topic_key, count(*) AS n FROM map_points GROUP BY ALL)
GROUP BY title HAVING sum(n) > 1
UNION ALL
SELECT 'topic_names', title, sum(n), count(*)
FROM (SELECT title, topic_id, topic_name, count(*) AS n FROM topic_names GROUP BY ALL)
GROUP BY title HAVING sum(n) > 1
UNION ALL
SELECT 'cluster_labels', title, sum(n), count(*)
FROM (SELECT title, cluster_label, count(*) AS n FROM cluster_labels GROUP BY ALL)
GROUP BY title HAVING sum(n) > 1
