-- The detail card of each distinct picked title of each view found on the map.
SELECT v.req_id, g.title,
       CASE WHEN g.title IS NULL OR g.title = '' THEN 'Untitled' ELSE g.title END AS heading,
       g.cluster_label,
       CASE WHEN g.growth >= 0 THEN '↑' ELSE '↓' END || ' ' || CAST(abs(g.growth) AS VARCHAR) || ' abstracts' AS trend,
       g.year,
       CASE WHEN g.session_title IS NULL OR g.session_title = '' THEN 'N/A' ELSE g.session_title END AS session_title,
       CASE WHEN g.session_type IS NULL OR g.session_type = '' THEN 'N/A' ELSE g.session_type END AS session_type,
       g.abstract
FROM (SELECT DISTINCT req_id, unnest(title_picks) AS pick FROM view_requests) v
JOIN growth_map g ON g.title = v.pick
