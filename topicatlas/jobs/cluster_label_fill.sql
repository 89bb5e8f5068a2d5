-- The label of the lowest-row_ord row of each title, or 'Unknown Cluster'.
SELECT title, coalesce(cluster_label, 'Unknown Cluster') AS cluster_label
FROM (SELECT *, row_number() OVER (PARTITION BY title ORDER BY row_ord) AS rn FROM cluster_labels)
WHERE rn = 1
