-- Growth-map documents per first-point topic and year.
SELECT f.topic_id, g.year, count(*) AS documents
FROM growth_map g
JOIN first_per_title f ON g.title IS NOT DISTINCT FROM f.title
GROUP BY f.topic_id, g.year
