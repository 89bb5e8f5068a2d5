-- 'All', then each distinct non-null topic-map session type in code-point order.
SELECT CAST(0 AS BIGINT) AS position, CAST(NULL AS VARCHAR) AS value, 'All' AS label
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY session_type) AS BIGINT), session_type, session_type
FROM (SELECT DISTINCT session_type FROM topic_map WHERE session_type IS NOT NULL)
