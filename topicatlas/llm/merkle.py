"""A Merkle manifest of a dataset: one root digest, and a short proof for every row.

The rows of each group are the leaves of a binary tree, and the groups' roots
those of another.  Where a level holds an odd number of nodes, the last one is
hashed alone.  Builders take aligned blocks of leaves and append every node to
the log when it is complete, which is postorder.  The place of a node in the
log then follows from the sizes of the subtrees before it, so a proof finds
its siblings without any pointers.  A block's top node is a leaf of the next,
4,096 times smaller log.

Digests are lower-case hexadecimal SHA-256 of concatenated texts.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicatlas.llm.storage import write_and_reread
from topicatlas.operators.ordering import number_rows

BLOCK_LEVELS = 12


def row_digest(*values: Column) -> Column:
    """Digest of a row's values: `-` for null, else the length in bytes, a colon and the value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def completed_nodes(leaves: list[str], height: int) -> list[list[str]]:
    """For each leaf the nodes complete with it: itself and the ancestors whose last leaf it is."""
    log, waiting = [], [""] * height
    for number, node in enumerate(leaves, 1):
        done = [node]
        for level in range(height):
            if not waiting[level] and number < len(leaves):
                waiting[level] = node
                break
            node, waiting[level] = _hash(waiting[level] + node), ""
            done.append(node)
        log.append(done)
    return log


def log_place(last_leaf: np.ndarray, level: np.ndarray) -> np.ndarray:
    """Place in the log of the node of `level` whose last leaf is `last_leaf`.

    Before leaf n, n leaves and n - (one-bits of n) inner nodes are complete;
    the leaf's own ancestors follow it level by level.
    """
    return 2 * last_leaf - np.bitwise_count(last_leaf) + level


def _append(block_levels: int):
    def append(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        alone = block["of"][0].as_py() <= 2**block_levels
        height = (len(block) - 1).bit_length() if alone else block_levels
        return block.append_column("nodes", pa.array(completed_nodes(block["digest"].to_pylist(), height), pa.list_(pa.string())))

    return append


def _siblings(block: pa.Table) -> pa.Table:
    """Adds `path`: for each level, what stands before and after the node in its parent."""
    block = block.sort_by("place")
    height, size = len(block["nodes"][-1]) - 1, len(block)
    log = pa.concat_arrays([block["nodes"].combine_chunks().flatten(), pa.array([""])])
    level = np.arange(height)
    sibling = (np.arange(size)[:, None] >> level) ^ 1
    last_leaf = np.minimum((sibling + 1) << level, size) - 1
    place = np.where(sibling << level < size, log_place(last_leaf, level), len(log) - 1)
    side = lambda here: log.take(pa.array(np.where(here, place, len(log) - 1).ravel()))
    steps = pa.StructArray.from_arrays([side(sibling % 2 == 0), side(sibling % 2 == 1)], ["before", "after"])
    path = pa.ListArray.from_arrays(pa.array(np.arange(size + 1, dtype=np.int32) * height), steps)
    return block.drop_columns(["nodes"]).append_column("path", path)


def _schema(df: DataFrame, added: str) -> str:
    return ", ".join([*(f"`{name}` {kind}" for name, kind in df.dtypes), added])


def build_log(leaves: DataFrame, block_levels: int = BLOCK_LEVELS) -> list[DataFrame]:
    """Appends the trees over `leaves` to logs, the leaves' own log first.

    `leaves` has tree (which tree), place and of (as `number_rows` gives them)
    and digest; further columns stay with their leaf.
    """
    logs = []
    while True:
        blocks = leaves.withColumn("block", F.shiftright("place", block_levels))
        log = blocks.groupBy("tree", "block").applyInArrow(_append(block_levels), _schema(blocks, "nodes array<string>"))
        logs.append(log := write_and_reread(log, "tree-log"))
        closing = F.col("place") + 1 == F.least("of", F.shiftleft(F.col("block") + 1, block_levels))
        above = F.ceil(F.col("of") / 2**block_levels).alias("of")
        leaves = log.where(closing).select("tree", F.col("block").alias("place"), above, F.element_at("nodes", -1).alias("digest"))
        if leaves.where("of > 1").isEmpty():
            return [*logs, leaves]


def prove(logs: list[DataFrame]) -> DataFrame:
    """The leaves of `build_log` with path (their siblings up to the top) and top, the tree's root."""
    *logs, tops = logs
    steps = "array<struct<before: string, after: string>>"
    proven = tops.select("tree", "place", F.array().cast(steps).alias("path"), F.col("digest").alias("top"))
    for log in reversed(logs):
        above = proven.select(F.col("tree").alias("_tree"), F.col("place").alias("_block"), F.col("path").alias("_rest"), "top")
        own = log.groupBy("tree", "block").applyInArrow(_siblings, _schema(log.drop("nodes"), f"path {steps}"))
        both = own.join(above, own["tree"].eqNullSafe(above["_tree"]) & (own["block"] == above["_block"]))
        proven = both.withColumn("path", F.concat("path", "_rest")).drop("_tree", "_block", "_rest", "block")
    return proven


def fold(digest: Column, path: Column) -> Column:
    """The root that a leaf's digest and its siblings give; any other digest gives another root."""
    return F.aggregate(path, digest, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def path_digest(path: Column) -> Column:
    """Digest of all siblings, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def prove_rows(rows: DataFrame, group: str, order: str, digest: str = "digest", block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Every row with its group's root, the dataset's root and the proof between them.

    `rows` has each row's digest (see `row_digest`).  Adds subroot, root and
    path, the row's siblings from its own level up to the root; `fold` of digest
    and path gives root.  Leaves ascend by `order`, groups by their name in
    byte order.  Nulls come first in both, rows with a null group form one, and
    of rows equal in `order` the lesser digest comes first.  An empty table
    gives an empty result.  Other columns are carried along; their names must
    not be tree, place, of, block, nodes, path, top, subroot or root.
    """
    leaves = number_rows(rows.withColumn("tree", F.col(group)).withColumn("digest", F.col(digest)), "tree", [order, "digest"])
    logs = build_log(leaves, block_levels)
    proven = prove(logs)
    groups = logs[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("name"), "digest")
    upper = prove(build_log(number_rows(groups, "tree", ["name"]), block_levels))
    upper = upper.select("name", F.col("path").alias("_rest"), F.col("top").alias("root"))
    both = proven.join(upper, proven["tree"].eqNullSafe(upper["name"])).withColumn("path", F.concat("path", "_rest"))
    return both.withColumnRenamed("top", "subroot").select(*rows.columns, "subroot", "root", "path")
