-- Per cluster label of the growth map: documents, distinct first-point
-- topics, the topic with most documents (ties to the smaller id, null last)
-- and its share.
WITH r AS (
  SELECT g.cluster_label, f.topic_id
  FROM growth_map g JOIN first_per_title f ON g.title IS NOT DISTINCT FROM f.title
), c AS (
  SELECT cluster_label, topic_id, count(*) AS n FROM r GROUP BY 1, 2
), t AS (
  SELECT cluster_label, sum(n) AS documents, count(*) AS topics FROM c GROUP BY 1
), b AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cluster_label ORDER BY n DESC, topic_id ASC NULLS LAST) AS rk FROM c
  ) WHERE rk = 1
)
SELECT t.cluster_label, CAST(t.documents AS BIGINT) AS documents, t.topics, b.topic_id AS top_topic_id,
       b.n / t.documents AS top_share
FROM t JOIN b ON t.cluster_label IS NOT DISTINCT FROM b.cluster_label
