-- Distinct non-null growth-map session types in code-point order.
SELECT CAST(row_number() OVER (ORDER BY session_type) AS BIGINT) AS position, session_type
FROM (SELECT DISTINCT session_type FROM growth_map WHERE session_type IS NOT NULL)
