"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicatlas.llm.storage import write_and_reread


def _large_star(links: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on its smallest neighbour."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: columns id, component_id (its least id).

    `links` has two long columns, one row per link in either direction; nulls
    and self-links are ignored.  The two star steps alternate until the links
    no longer change; they then form one star per component.  Node minima are
    pre-aggregated and joined back, so that a node with very many links is
    split like any skewed join.  An empty table gives an empty result.
    """
    a, b = links.columns[:2]
    now = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    now, before = write_and_reread(now, "links"), None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return now.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(
                now.select("b", "b").distinct()
            )
        before = state
        now = write_and_reread(_small_star(_large_star(now)), "links")
