-- Filled growth with its arrow-and-size text.
SELECT topic_id, growth,
       CASE WHEN growth >= 0 THEN '↑' ELSE '↓' END || ' ' || CAST(abs(growth) AS VARCHAR) || ' abstracts' AS trend
FROM (SELECT topic_id, CAST(coalesce(present_count - past_count, 0) AS BIGINT) AS growth FROM topic_counts)
