-- Points with every cluster-label row of the same title.
SELECT p.row_ord, c.row_ord AS label_ord, p.title, c.cluster_label
FROM map_points p
LEFT JOIN cluster_labels c ON p.title IS NOT DISTINCT FROM c.title
