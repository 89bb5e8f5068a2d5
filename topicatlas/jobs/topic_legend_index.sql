-- The first 100 distinct topic codes in text order, cycling through 20 slots.
SELECT position, topic_code, (position - 1) % 20 AS slot
FROM (
  SELECT CAST(row_number() OVER (ORDER BY topic_code) AS BIGINT) AS position, topic_code
  FROM (SELECT DISTINCT topic_code FROM topic_map)
)
WHERE position <= 100
