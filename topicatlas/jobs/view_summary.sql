-- Per saved view: visible and selected documents and mean visible growth.
SELECT v.req_id,
       count(e.req_id) AS visible,
       CAST(coalesce(sum(CASE WHEN e.selected THEN 1 ELSE 0 END), 0) AS BIGINT) AS selected,
       avg(e.growth) AS mean_growth
FROM view_requests v
LEFT JOIN explore_growth_views e ON e.req_id = v.req_id
GROUP BY v.req_id
