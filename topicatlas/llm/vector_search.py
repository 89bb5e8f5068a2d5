"""Approximate nearest neighbours by inner product, on robust-pruned directed graphs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from topicatlas.llm.graphs import Graph, matrix, runs, usable
from topicatlas.llm.storage import write_and_reread

SHARD_VECTORS = 4096
BEAM = 96
WIDEST_BEAM = 768  # queries that need more are compared with all vectors of the graph
SMALL = 512  # so few vectors need no graph
AUDITED = 32  # queries of each block of 256 that are compared with all vectors of a graph
AUDIT_RECALL = 0.97


def _raised(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors made equally long by one more component: nearest in angle is then largest in inner product."""
    rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
    return (np.column_stack([vectors, rest]) / longest).astype(np.float32)


class Band:
    """Vectors of similar length: the longest is at most twice as long as the others."""

    def __init__(self, nodes: np.ndarray, vectors: np.ndarray, longest: float):
        self.nodes, self.vectors, self.beam = nodes, _raised(vectors, longest), BEAM
        self.graph = Graph(self.vectors) if len(nodes) > SMALL else None
        if self.graph:
            self.graph.reach_all(16)

    def search(self, queries: np.ndarray, k: int) -> np.ndarray:
        """For each query, nodes that hold its `k` largest inner products; -1 fills up.

        The beam doubles until the audited queries find theirs.
        """
        k = min(k, len(self.nodes))
        if self.graph:
            audited = np.arange(0, len(queries), max(1, len(queries) // AUDITED))
            least = np.partition(queries[audited] @ self.vectors.T, -k, axis=1)[:, [-k]] - np.float32(1e-6)
            while max(self.beam, 2 * k) <= WIDEST_BEAM:
                found, near = self.graph.search(queries, max(self.beam, 2 * k))
                if np.minimum((near[audited] >= least).sum(axis=1), k).mean() >= AUDIT_RECALL * k:
                    return np.where(found < 0, -1, self.nodes[found])
                self.beam *= 2
        width = min(2 * k, len(self.nodes))
        return self.nodes[np.argpartition(queries @ self.vectors.T, -width, axis=1)[:, -width:]]


def bands(vectors: np.ndarray) -> list[Band]:
    """The vectors by length, so that a long one does not blur the angles between short ones."""
    lengths = np.sqrt((vectors**2).sum(axis=1))
    order, out, start = np.argsort(-lengths, kind="stable"), [], 0
    while start < len(order):
        longest = lengths[order[start]]
        end = max(start + 1, int(np.searchsorted(-lengths[order], -longest / 2)))
        nodes = np.sort(order[start:end])  # graphs want their vectors in random order, as they came
        out.append(Band(nodes, vectors[nodes], longest))
        start = end
    return out


def _search(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, members, parts = None, [], None
        for (size, shard, role), rows in runs(batches, ["size", "shard", "role"]):
            if key != (size, shard):
                key, members, parts = (size, shard), [], None
            if role == 0:
                members.append((rows.column("ids").to_pylist(), matrix(rows.column("vector"))))
                continue
            if parts is None:
                ids, vectors = [i for part, _ in members for i in part], np.concatenate([v for _, v in members])
                parts = bands(vectors)
            for start in range(0, rows.num_rows, 256):
                part = rows.slice(start, 256)
                queries = matrix(part.column("vector"))
                lengths = np.sqrt((queries**2).sum(axis=1, keepdims=True))
                flat = np.column_stack([queries / lengths, np.zeros(len(queries))]).astype(np.float32)
                found = np.hstack([part.search(flat, k + 1) for part in parts])
                out = []
                for query, own, near in zip(part.column("ids").to_pylist(), queries, found, strict=True):
                    near = near[near >= 0]
                    scores = (vectors[near] * own).sum(axis=1)
                    best = np.lexsort(([ids[i][0] for i in near], -scores))[: k + 1]
                    out += [(query[0], i, scores[b]) for b in best for i in ids[near[b]] if i != query[0]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[n] for r in out], t) for n, t in enumerate((pa.int64(), pa.int64(), pa.float64()))], ["query_id", "id", "score"]
                )

    return search


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The `k` vectors of largest inner product for every query.

    Both tables have `id_col` and `vector_col`.  Returns query_id, rank from 1,
    the found id and score, nearest first, ties by the smaller id; a vector is
    not found for a query of its own id.  Equal vectors stand in the index once,
    with the k + 1 smallest ids.  The index is cut into shards by hash, and each
    shard into graphs by length; every one is searched for every query and keeps
    the best.

    Null, empty and zero vectors, those with null or non-finite components, and
    rows with a null id take no part; only vectors of one length are compared.
    Other columns are ignored.
    """
    def read(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
        return rows.where(usable(F.col("vector")) & F.col("id").isNotNull()).withColumn("size", F.size("vector")).distinct()

    known = read(vectors)
    first = F.row_number().over(W.partitionBy("vector").orderBy("id"))
    classes = known.withColumn("place", first).where(f"place <= {k + 1}").groupBy("size", "vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    classes = write_and_reread(classes, "vectors")
    shards = max(1, -(-classes.count() // SHARD_VECTORS))
    members = classes.select("size", F.pmod(F.xxhash64("ids"), F.lit(shards)).cast("int").alias("shard"), F.lit(0).alias("role"), "ids", "vector")
    asked = read(queries).select("size", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(1).alias("role"), F.array("id").alias("ids"), "vector")
    asked = asked.join(members.select("size", "shard").distinct(), ["size", "shard"], "left_semi")
    rows = members.union(asked).repartition(shards, "size", "shard").sortWithinPartitions("size", "shard", "role", F.xxhash64("ids"))
    found = rows.mapInArrow(_search(k), "query_id long, id long, score double")
    place = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(f"rank <= {k}").select("query_id", "rank", F.col("id").alias(id_col), "score")
