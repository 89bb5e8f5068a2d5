-- The lowest-row_ord point of each title, null titles as one title.
SELECT row_ord, title, abstract,
       CASE WHEN CAST(x AS VARCHAR) = 'nan' THEN NULL ELSE x END AS x,
       CASE WHEN CAST(y AS VARCHAR) = 'nan' THEN NULL ELSE y END AS y,
       topic_id, topic_key
FROM (SELECT *, row_number() OVER (PARTITION BY title ORDER BY row_ord) AS rn FROM map_points)
WHERE rn = 1
