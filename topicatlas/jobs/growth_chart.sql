-- The growth map under the names that a chart uses.
SELECT x, y, title AS abstract_title, cluster_label AS cluster, growth, year, session_title, session_type
FROM growth_map
