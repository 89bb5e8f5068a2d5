-- Per first-point topic: distinct point titles, those with metadata, those
-- whose first label row has a label.
WITH mt AS (SELECT DISTINCT title FROM abstract_meta),
c AS (
  SELECT title, cluster_label FROM (
    SELECT *, row_number() OVER (PARTITION BY title ORDER BY row_ord) AS rn FROM cluster_labels
  ) WHERE rn = 1
)
SELECT f.topic_id, count(*) AS documents,
       count(*) FILTER (WHERE mt.present) AS with_metadata,
       count(*) FILTER (WHERE c.cluster_label IS NOT NULL) AS with_label
FROM first_per_title f
LEFT JOIN (SELECT title, true AS present FROM mt) mt ON f.title IS NOT DISTINCT FROM mt.title
LEFT JOIN c ON f.title IS NOT DISTINCT FROM c.title
GROUP BY f.topic_id
