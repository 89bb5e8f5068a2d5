-- Per saved view, the visible growth-map documents, flagged and weighted.
SELECT req_id, title, x, y, cluster_label, growth, year, selected,
       CASE WHEN selected THEN CAST(1.0 AS DOUBLE) ELSE 0.05 END AS weight
FROM (
  SELECT v.req_id, g.title, g.x, g.y, g.cluster_label, g.growth, g.year,
         coalesce((v.year IS NULL OR v.year = g.year)
                  AND (v.session_type IS NULL OR v.session_type = g.session_type)
                  AND (len(v.title_picks) = 0 OR list_contains(v.title_picks, g.title)), false) AS selected
  FROM view_requests v
  JOIN growth_map g
    ON (v.pattern = '' OR (g.title IS NOT NULL AND regexp_matches(g.title, v.pattern, 'i')))
   AND ((v.x_min IS NULL AND v.x_max IS NULL AND v.y_min IS NULL AND v.y_max IS NULL)
        OR (g.x >= v.x_min AND g.x <= v.x_max AND g.y >= v.y_min AND g.y <= v.y_max))
)
