-- The ten largest and ten smallest filled growths, ties by topic id, named
-- by each topic's most frequent generated name.
WITH g AS (
  SELECT topic_id, CAST(coalesce(present_count - past_count, 0) AS BIGINT) AS growth FROM topic_counts
), named AS (
  SELECT topic_id, topic_name, count(*) AS k FROM topic_names WHERE topic_name IS NOT NULL GROUP BY topic_id, topic_name
), best AS (
  SELECT topic_id, topic_name AS name FROM (
    SELECT *, row_number() OVER (PARTITION BY topic_id ORDER BY k DESC, topic_name) AS r FROM named
  ) WHERE r = 1
), ranked AS (
  SELECT 'up' AS direction, row_number() OVER (ORDER BY growth DESC, topic_id) AS rank, topic_id, growth FROM g
  UNION ALL
  SELECT 'down' AS direction, row_number() OVER (ORDER BY growth ASC, topic_id) AS rank, topic_id, growth FROM g
)
SELECT r.direction, CAST(r.rank AS BIGINT) AS rank, r.topic_id, r.growth, b.name
FROM ranked r LEFT JOIN best b ON b.topic_id = r.topic_id
WHERE r.rank <= 10
