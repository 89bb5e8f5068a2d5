-- Per saved view, the visible topic-map rows, flagged and weighted.
SELECT req_id, title, topic_code, topic_name, x, y, year, selected,
       CASE WHEN selected THEN CAST(0.9 AS DOUBLE) ELSE 0.01 END AS weight
FROM (
  SELECT v.req_id, t.title, t.topic_code, t.topic_name, t.x, t.y, t.year,
         coalesce((v.year IS NULL OR v.year = t.year)
                  AND (v.session_type IS NULL OR v.session_type = t.session_type)
                  AND (len(v.topic_picks) = 0 OR list_contains(v.topic_picks, t.topic_code)), false) AS selected
  FROM view_requests v
  JOIN topic_map t
    ON (v.pattern = '' OR (t.title IS NOT NULL AND regexp_matches(t.title, v.pattern, 'i')))
   AND ((v.x_min IS NULL AND v.x_max IS NULL AND v.y_min IS NULL AND v.y_max IS NULL)
        OR (t.x >= v.x_min AND t.x <= v.x_max AND t.y >= v.y_min AND t.y <= v.y_max))
)
