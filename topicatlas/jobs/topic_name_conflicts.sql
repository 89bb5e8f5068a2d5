-- (title, topic) groups with two or more distinct non-null names.
SELECT title, topic_id, count(DISTINCT topic_name) AS names, min(topic_name) AS first_name, max(topic_name) AS last_name
FROM topic_names
GROUP BY title, topic_id
HAVING count(DISTINCT topic_name) >= 2
