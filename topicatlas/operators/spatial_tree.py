"""Exact nearest neighbours on blocks of points.

Points are cut into slices of equal count by x, and each slice into leaves of
equal count by y; successive leaves of a slice make a block.  So dense places get
small blocks and empty ones none, however the points lie.  A query is compared with
the points of the block nearest to it, which tells how far its neighbours can be
at most, and then with those of all blocks that reach so near.  Blocks are found
by walking down a tree of bounding boxes, which holds a few numbers a block.
Distances of boxes are computed like those of points, so rounding never loses a
neighbour.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicatlas import tables
from topicatlas.operators.ordering import number_rows
from topicatlas.sources.sinks import materialize

FAN = 16
#: Leaves of a block, whose points one task compares with queries at once.
BLOCK_LEAVES = 64
#: Queries that walk down the tree, or are compared with a block, at a time.
QUERY_RUN = 1024
#: A block that more queries ask is compared with them in several tasks.
GROUP_QUERIES = 1 << 16


class Tree(NamedTuple):
    points: DataFrame  # with the leaf and the block that hold each
    levels: list[np.ndarray]  # boxes, one column a node (x0, x1, y0, y1, points held), the root's children first


def finite(c: Column) -> Column:
    """False for null, NaN and infinite values."""
    return F.coalesce(F.abs(c) < math.inf, F.lit(False))


def _levels(boxes: np.ndarray) -> list[np.ndarray]:
    """The blocks' boxes under ever larger ones around every `FAN` successive ones."""
    levels = []
    while True:
        filled = np.full((5, max(1, math.ceil(boxes.shape[1] / FAN)) * FAN), np.inf)
        filled[[1, 3]], filled[4] = -np.inf, 0
        filled[:, : boxes.shape[1]] = boxes
        levels.insert(0, filled)
        x0, x1, y0, y1, held = filled.reshape(5, -1, FAN)
        boxes = np.stack([x0.min(1), x1.max(1), y0.min(1), y1.max(1), held.sum(1)])
        if boxes.shape[1] == 1:
            return levels


def build_tree(points: DataFrame, fan: int = FAN) -> Tree:
    """A tree over `points`, which have finite x and y; other columns are kept.

    Points at one place should be reduced before to those that an answer can use.
    """
    by_x = number_rows(points.withColumn("_slice", F.lit(0)), "_slice", ["x", "y"])
    total = by_x.agg(F.max("of")).first()[0] or 0
    in_block = fan * BLOCK_LEAVES
    slices = max(1, math.ceil(math.sqrt(total / in_block)))
    in_slice = max(1, math.ceil(total / slices))
    blocks_in_slice = math.ceil(in_slice / in_block)
    sliced = by_x.withColumn("_slice", F.floor(F.col("place") / in_slice)).drop("place", "of")
    by_y = F.row_number().over(W.partitionBy("_slice").orderBy("y", "x")) - 1  # a slice holds the root of in_block * total
    leaf = F.col("_slice") * blocks_in_slice * BLOCK_LEAVES + F.floor(by_y / fan)
    placed = sliced.withColumn("leaf", leaf).withColumn("block", F.floor(F.col("leaf") / BLOCK_LEAVES)).drop("_slice")
    placed = materialize(placed, tables.new_output_dir(points.sparkSession, "tree-points"))

    around = [F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"), F.count("*").alias("held")]
    found = placed.groupBy("block").agg(*around).toArrow()  # one small row for about a thousand points
    boxes = np.full((5, slices * blocks_in_slice), np.inf)
    boxes[[1, 3]], boxes[4] = -np.inf, 0
    boxes[:, found["block"].to_numpy()] = [found[c].to_numpy() for c in ("x0", "x1", "y0", "y1", "held")]
    return Tree(placed, _levels(boxes))


def _length(dx: np.ndarray, dy: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore", under="ignore"):
        return np.sqrt(dx * dx + dy * dy)


def _open_blocks(x: np.ndarray, y: np.ndarray, bound: np.ndarray, levels: list[np.ndarray], k: int) -> tuple[np.ndarray, ...]:
    """Blocks that may hold one of the `k` nearest points of each query: places of the queries, blocks, distances."""
    at, node, bound = np.arange(len(x)), np.zeros(len(x), np.int64), bound.copy()
    for boxes in levels:
        node = (node[:, None] * FAN + np.arange(FAN)).ravel()
        at = np.repeat(at, FAN)
        real = boxes[4, node] > 0
        at, node = at[real], node[real]
        x0, x1, y0, y1, held = boxes[:, node]
        qx, qy = x[at], y[at]
        near = _length(np.maximum(np.maximum(x0 - qx, qx - x1), 0), np.maximum(np.maximum(y0 - qy, qy - y1), 0))
        far = _length(np.maximum(np.abs(x0 - qx), np.abs(x1 - qx)), np.maximum(np.abs(y0 - qy), np.abs(y1 - qy)))
        np.minimum.at(bound, at, np.where(held >= k, far, np.inf))
        kept = near <= bound[at]
        at, node, near = at[kept], node[kept], near[kept]
    return at, node, near


def _visits(levels: list[np.ndarray], k: int, only_nearest: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds to each query the blocks it must ask, or only the nearest."""

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, QUERY_RUN):
                batch = whole.slice(start, QUERY_RUN)
                x, y, bound = (batch[c].to_numpy(zero_copy_only=False) for c in ("qx", "qy", "bound"))
                at, node, near = _open_blocks(x, y, bound, levels, k)
                if only_nearest:
                    order = np.lexsort((near, at))
                    first = order[np.unique(at[order], return_index=True)[1]]
                    at, node = at[first], node[first]
                yield pa.RecordBatch.from_arrays([*batch.take(pa.array(at)).columns, pa.array(node)], [*batch.schema.names, "block"])

    return visit


def _compared(asked: pa.Table, points: pa.Table, k: int) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of queries with their distances from all points, and that of the k-th nearest point, at most the bound."""
    px, py = points["x"].to_numpy(), points["y"].to_numpy()
    for start in range(0, asked.num_rows if len(px) else 0, QUERY_RUN):
        run = asked.slice(start, QUERY_RUN)
        distance = _length(run["qx"].to_numpy()[:, None] - px, run["qy"].to_numpy()[:, None] - py)
        bound = run["bound"].to_numpy()
        if len(px) >= k:
            bound = np.minimum(bound, np.partition(distance, k - 1, axis=1)[:, k - 1])
        yield run, distance, bound


def _ask(visits: DataFrame, points: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: T.StructType) -> DataFrame:
    """Each block's queries compared with its points; blocks that very many queries ask are split by query."""
    visits = materialize(visits, tables.new_output_dir(visits.sparkSession, "tree-visits"))
    pieces = F.ceil(F.count("*") / GROUP_QUERIES).cast("int").alias("pieces")
    asked = F.broadcast(visits.groupBy("block").agg(pieces))  # one small row a block
    piece = F.pmod(F.xxhash64("query"), F.col("pieces")).cast("int").alias("piece")
    queries = visits.join(asked, "block").select(*visits.columns, piece)
    copies = points.join(asked, "block").select(*points.columns, F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"))
    keys = ["block", "piece"]
    return queries.groupBy(*keys).cogroup(copies.groupBy(*keys)).applyInArrow(compare, schema)


def nearest_candidates(queries: DataFrame, tree: Tree, k: int = 1) -> DataFrame:
    """Every query with all points that may be among its `k` nearest, and their distance.

    `queries` has a distinct `query`, and finite qx and qy.  At least the `k`
    nearest come back, with all others as near as the k-th one (all points, if
    there are fewer), as `query`, the points' own columns and `distance`.
    """
    asked = queries.select("query", F.col("qx").cast("double"), F.col("qy").cast("double"), F.lit(math.inf).alias("bound"))
    points = tree.points.drop("leaf")
    own = [f for f in points.schema.fields if f.name != "block"]
    names = [f.name for f in own]
    bounded = T.StructType(asked.schema.fields)
    found = T.StructType([asked.schema["query"], *own, T.StructField("distance", T.DoubleType())])
    to_visit = T.StructType([*bounded.fields, T.StructField("block", T.LongType())])

    def bound_by_block(group: pa.Table, near: pa.Table) -> pa.Table:
        runs = [run.select(["query", "qx", "qy"]).append_column("bound", pa.array(bound)) for run, _, bound in _compared(group, near, k)]
        return pa.concat_tables(runs) if runs else group.select(bounded.names)

    def within_bound(group: pa.Table, near: pa.Table) -> pa.Table:
        runs = []
        for run, distance, bound in _compared(group, near, k):
            at, point = np.nonzero(distance <= bound[:, None])
            rows = near.select(names).take(pa.array(point)).add_column(0, "query", run["query"].take(pa.array(at)))
            runs.append(rows.append_column("distance", pa.array(distance[at, point])))
        return pa.concat_tables(runs) if runs else near.select(names).slice(0, 0).add_column(0, "query", group["query"].slice(0, 0)).append_column("distance", pa.array([], pa.float64()))

    nearest = asked.mapInArrow(_visits(tree.levels, k, True), to_visit)
    asked = _ask(nearest, points, bound_by_block, bounded)
    return _ask(asked.mapInArrow(_visits(tree.levels, k, False), to_visit), points, within_bound, found)
