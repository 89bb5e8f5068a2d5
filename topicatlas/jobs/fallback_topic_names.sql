-- The generated name, or 'Topic N' from the filled topic id when null.
SELECT title, coalesce(topic_id, 0) AS topic_id,
       coalesce(topic_name, 'Topic ' || CAST(coalesce(topic_id, 0) AS VARCHAR)) AS display_name
FROM topic_names
