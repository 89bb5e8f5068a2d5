"""Exact k nearest neighbours of map points, through blocks of points near each other.

Points sharing exact coordinates are reduced before the search to the
k + 1 smallest titles per location: no answer can use more than k titles
from one location (plus the asking point itself), and ties break by title.
This keeps a location that holds a large share of the points from turning
into a quadratic candidate set.  The reduction is a two-step top-n (per
location and hash piece, then per location) so no location is gathered
into one task.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicatlas.operators.spatial_tree import build_tree, finite, nearest_candidates
from topicatlas.sources.sinks import materialize

# Hash pieces for the first step of the per-location top-n.
LOCATION_PIECES = 64


def _location_top(points: DataFrame, keep: int) -> DataFrame:
    """The `keep` smallest titles per exact location, in two steps."""
    piece = F.pmod(F.xxhash64("title"), F.lit(LOCATION_PIECES))
    w1 = Window.partitionBy("x", "y", "_piece").orderBy(F.col("title").asc_nulls_last())
    step1 = (
        points.withColumn("_piece", piece)
        .withColumn("_r", F.row_number().over(w1))
        .where(F.col("_r") <= keep)
        .drop("_r", "_piece")
    )
    w2 = Window.partitionBy("x", "y").orderBy(F.col("title").asc_nulls_last())
    return step1.withColumn("_r", F.row_number().over(w2)).where(F.col("_r") <= keep).drop("_r")


def nearest_neighbors(
    points: DataFrame,
    k: int,
    work_dir: str,
    title: str = "title",
    x: str = "x",
    y: str = "y",
) -> DataFrame:
    """Per point: its k nearest other points as (title, rank, neighbor, distance).

    Distance is Euclidean; ties break by neighbour title in code-point
    order.  Points without finite coordinates take no part.  `work_dir` is a
    fresh folder on shared storage for the numbered points.
    """
    pts = points.select(F.col(title).alias("title"), F.col(x).alias("x"), F.col(y).alias("y"))
    pts = pts.where(finite(F.col("x")) & finite(F.col("y"))).withColumn("pid", F.monotonically_increasing_id())
    pts = materialize(pts, os.path.join(work_dir, "points"))
    tree = build_tree(_location_top(pts, k + 1).withColumnRenamed("title", "neighbor"))
    asked = pts.select(F.col("pid").alias("query"), F.col("x").alias("qx"), F.col("y").alias("qy"))
    others = nearest_candidates(asked, tree, k + 1).where("pid != query")
    nearest = Window.partitionBy("query").orderBy("distance", F.col("neighbor").asc_nulls_last())
    ranked = others.withColumn("rank", F.row_number().over(nearest).cast("long")).where(F.col("rank") <= k)
    ranked = ranked.join(pts.select(F.col("pid").alias("query"), "title"), "query")
    return ranked.select("title", "rank", "neighbor", "distance")
