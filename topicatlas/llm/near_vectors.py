"""Near-duplicate embeddings by hierarchical navigable small-world graphs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicatlas.llm.components import connected_components
from topicatlas.llm.graphs import Graph, matrix, runs, usable
from topicatlas.llm.storage import write_and_reread

COSINE = 0.93
SHARD_VECTORS = 4096
FIRST_BEAM = 96
WIDEST_BEAM = 512  # queries with more links in a shard are compared with all of it
AUDITED = 32  # queries of each block of 256 that are compared with the whole shard
AUDIT_RECALL = 1.0


class Layers:
    """A hierarchy of graphs, each over a sixteenth of the vectors of the one below."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        sizes = [len(vectors)]
        while sizes[-1] > 64:
            sizes.append(sizes[-1] // 16)
        self.graphs = [Graph(vectors[:n]) for n in sizes]  # in random order, so any first part is a sample
        self.graphs[0].reach_all(8)

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """From the top layer down, each layer's nearest nodes start the search of the next."""
        starts = None
        for graph in self.graphs[:0:-1]:
            starts = graph.search(queries, 16, starts)[0][:, :8]
        return self.graphs[0].search(queries, width, starts)

    def linked(self, queries: np.ndarray, beam: int) -> tuple[list[np.ndarray], int]:
        """Nodes within reach of each query, and the beam that passed the audit.

        A beam that ends within reach may have missed more and is doubled; so
        is every beam until the audited queries' links are found.
        """
        reach = np.float32(COSINE - 1e-5)  # single precision; callers confirm in double
        audited = np.arange(0, len(queries), max(1, len(queries) // AUDITED))
        truth = queries[audited] @ self.vectors.T >= reach
        while True:
            found: list = [None] * len(queries)
            left, width = np.arange(len(queries)), beam
            while len(left) and width < min(WIDEST_BEAM, len(self.vectors)):
                ids, near = self.search(queries[left], width)
                full = near[:, -1] >= reach
                for i in np.flatnonzero(~full):
                    found[left[i]] = ids[i][near[i] >= reach]
                left, width = left[full], 2 * width
            for start in range(0, len(left), 64):
                block = left[start : start + 64]
                for i, hits in zip(block, queries[block] @ self.vectors.T >= reach, strict=True):
                    found[i] = np.flatnonzero(hits)
            if sum(len(found[i]) for i in audited) >= AUDIT_RECALL * truth.sum() or beam >= WIDEST_BEAM:
                return found, beam
            beam *= 2


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each query's number of links in the shard, with links that suffice to join all its groups."""
    key, members, layers, beam = None, [], None, FIRST_BEAM
    for (group, shard, role), rows in runs(batches, ["group", "shard", "role"]):
        if key != (group, shard):
            key, members, layers, beam = (group, shard), [], None, FIRST_BEAM
        vectors = matrix(rows.column("vector"))
        vectors /= np.sqrt((vectors**2).sum(axis=1, keepdims=True))
        if role == 0:
            members.append((rows.column("id").to_numpy(), rows.column("copies").to_numpy(), vectors))
            continue
        if layers is None:
            ids, copies, known = (np.concatenate([m[k] for m in members]) for k in range(3))
            layers, joined = Layers(known.astype(np.float32)), np.arange(len(ids))
        for start in range(0, len(vectors), 256):
            block, own = vectors[start : start + 256], rows.column("id").to_numpy()[start : start + 256]
            found, beam = layers.linked(block.astype(np.float32), beam)
            out = []
            for query, vector, near in zip(own.tolist(), block, found, strict=True):
                near = near[((known[near] * vector).sum(axis=1) >= COSINE) & (ids[near] != query)]
                groups, first = np.unique(joined[near], return_index=True)
                if len(groups) > 1:
                    joined[np.isin(joined, groups)] = groups[0]
                out.append((query, int(copies[near].sum()), ids[near[first]].tolist()))
            kinds = (pa.int64(), pa.int64(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], t) for k, t in enumerate(kinds)], ["id", "links", "some"])


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Near-duplicate groups among vectors of equal label.

    Links vectors with a cosine of at least 0.93.  The search is approximate: it
    may miss a link now and then, and each link it finds is confirmed in double
    precision.  Returns one row per input
    row: the id, n_links (other vectors linked directly), component_id (the
    least id reachable over links, itself included) and kept (the id is
    component_id).

    Equal vectors are indexed once and counted as often as they occur.  A
    label's vectors are spread by hash over shards with a graph each, and every
    shard is searched for each of the label's vectors.

    Rows with a null label or id, null, empty or zero vectors, and vectors with
    null or non-finite components link with nothing; so do vectors of different
    lengths.  For a null id, component_id is null and kept is true.  Rows that
    repeat an id are one vector each for n_links.  Other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    fit = rows.where(usable(F.col("vector")) & F.col("id").isNotNull() & F.col("label").isNotNull())
    fit = fit.withColumn("group", F.concat_ws(":", F.col("label").cast("string"), F.size("vector")))
    classes = fit.groupBy("group", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    sizes = classes.groupBy("group").agg(F.ceil(F.count("*") / SHARD_VECTORS).cast("int").alias("shards"))
    classes = write_and_reread(classes.join(sizes, "group"), "vector-classes")

    columns = ["group", "shard", "role", "id", "copies", "vector"]
    members = classes.withColumn("shard", F.pmod(F.xxhash64("id"), "shards").cast("int")).withColumn("role", F.lit(0)).select(*columns)
    asked = classes.withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))).withColumn("role", F.lit(1)).select(*columns)
    ordered = members.union(asked).repartition("group", "shard").sortWithinPartitions("group", "shard", "role", F.xxhash64("id", F.lit("order")))
    found = write_and_reread(ordered.mapInArrow(_links, "id long, links long, some array<long>"), "vector-links")

    copies = fit.join(classes.select("group", "vector", F.col("id").alias("least"), "copies"), ["group", "vector"]).select("id", "least", "copies")
    copies = write_and_reread(copies.distinct(), "vector-copies")
    joins = found.select("id", F.explode("some").alias("other")).union(copies.where("id > least").select("id", "least"))
    counts = found.groupBy(F.col("id").alias("least")).agg(F.sum("links").alias("links"))
    counted = copies.join(counts, "least", "left").groupBy("id").agg(F.sum(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (
        rows.select("id")
        .join(counted, "id", "left")
        .join(connected_components(joins), "id", "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
            F.coalesce(F.coalesce("component_id", "id") == F.col("id"), F.lit(True)).alias("kept"),
        )
    )
