"""topicatlas: Spark jobs for exploring a topic-mapped corpus of abstracts.

Documents arrive as raw exports (metadata, map points, topic names, cluster
labels, per-topic counts).  The package cleans and joins them into two
prepared maps, the topic map and the growth map, and answers search, facet,
selection, viewport, detail and report queries over them, all as Spark
DataFrame plans built from Spark's own expressions.
"""

__version__ = "0.1.0"
