"""Near-duplicate documents by min-max hashing.

Each permutation of a document's shingles yields two signature values, its
minimum and its maximum, so half as many permutations are hashed as with
plain MinHash, and the two are less correlated than two minima.  Documents
that agree on all values of a band meet in a bucket; every link is confirmed
on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicatlas.llm.components import connected_components
from topicatlas.llm.storage import write_and_reread
from topicatlas.llm.words import mix, shingle_set

#: Bands of 3 permutations (6 values): two sets of similarity 0.75 share no
#: bucket with a probability of 2 in 100,000, of similarity 0.8 of 4 in 10 million.
BANDS = 56
PERMUTATIONS_PER_BAND = 3
SHINGLE_WORDS = 5
PERCENT = 75
#: Shingles of the documents held in memory at once where groups are compared.
BLOCK_SHINGLES = 2_000_000

_random = np.random.default_rng(9)
_FACTORS = _random.integers(0, 2**31, (BANDS * PERMUTATIONS_PER_BAND, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, (BANDS * PERMUTATIONS_PER_BAND, 1), dtype=np.uint32)
_PLACES = np.random.default_rng(10).integers(0, 2**63, (BANDS, PERMUTATIONS_PER_BAND), dtype=np.uint64) | np.uint64(1)


def min_max(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest value of the set under every permutation."""
    low, high = np.full(len(_FACTORS), 2**32 - 1, np.uint32), np.zeros(len(_FACTORS), np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(values), 2048):
        permuted = values[start : start + 2048] * _FACTORS
        permuted += _SHIFTS
        np.minimum(low, permuted.min(axis=1), out=low)
        np.maximum(high, permuted.max(axis=1), out=high)
    return low, high


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit key per band; keys of different bands differ."""
    low, high = min_max(shingles)
    pairs = mix(low.astype(np.uint64) << np.uint64(32) | high).reshape(_PLACES.shape)
    return mix((pairs * _PLACES).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


def _lists(parts: list[np.ndarray], kind: type) -> pa.ListArray:
    ends = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([*parts, np.empty(0, kind)]).astype(kind, copy=False))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(text, SHINGLE_WORDS) for text in batch.column("text").to_pylist()]
        marks = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
        keys = [band_keys(s).view(np.int64) if len(s) else np.empty(0, np.int64) for s in sets]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(marks, pa.binary()), _lists(keys, np.int64)],
            ["id", "n", "mark", "bands"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(text, SHINGLE_WORDS).view(np.int64) for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("id"), _lists(sets, np.int64)], ["id", "shingles"])


def _shingles_of(ids: DataFrame, texts: DataFrame) -> DataFrame:
    sets = texts.join(ids, "id", "left_semi").mapInArrow(_sets, "id long, shingles array<long>")
    return write_and_reread(sets.dropDuplicates(["id"]), "shingle-sets")


def _compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Exact similarity of each pair: columns a, b, shared, united."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    both = pairs.join(left, "a").join(right, "b").withColumn("shared", F.size(F.array_intersect("x", "y")))
    return both.select("a", "b", "shared", (F.size("x") + F.size("y") - F.col("shared")).alias("united"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of near-duplicate documents.

    Two documents are linked if their sets of 5-word shingles have a Jaccard
    similarity of at least 0.75.  Returns one row per input row: the id,
    n_shingles, component_id (the least id reachable over links, itself
    included) and kept (the id is component_id).

    Equal sets are grouped first and stand for each other.  Each bucket
    compares its members with its least member, the hub.  Of the documents that
    met the same hub, those outside the hub's largest group are then compared
    with all others, block by block; only links that join groups come out.  So
    a bucket of copies costs one comparison a member.

    Null or wordless texts have no shingles and are linked with nothing.  Rows
    with a null id are returned with component_id null and kept true.  Rows
    with the same id count as one document.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = write_and_reread(texts.mapInArrow(_signatures, "id long, n long, mark binary, bands array<long>"), "signatures")
    known = signed.where("id is not null and mark is not null")
    classes = known.groupBy("mark").agg(F.min("id").alias("least"))
    copies = known.select("id", "mark").join(classes, "mark").select("id", "least").where("id > least")

    firsts = known.join(classes.select(F.col("least").alias("id"), "mark"), ["id", "mark"], "left_semi")
    keys = firsts.select("id", "n", F.explode("bands").alias("bucket"))
    hubs = keys.groupBy("bucket").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("last > hub")
    members = write_and_reread(keys.join(hubs.select("bucket", "hub"), "bucket"), "buckets")

    to_hub = members.where("id > hub").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct()
    sets = _shingles_of(members.select("id").distinct(), texts)
    compared = write_and_reread(_compare(to_hub, sets), "compared")
    found = compared.where(f"100 * shared >= {PERCENT} * united").select("a", "b")
    late = _links_beside_hubs(compared, sets, connected_components(found))
    groups = connected_components(found.union(late).union(copies))
    return (
        signed.select("id", F.col("n").alias("n_shingles"))
        .join(groups, "id", "left")
        .withColumn("component_id", F.coalesce("component_id", "id"))
        .withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)))
        .withColumnRenamed("id", id_col)
    )


def _links_beside_hubs(compared: DataFrame, sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Links between documents of one hub that its own links left in different groups."""
    met = compared.select(F.col("b").alias("hub"), F.col("a").alias("id"), "united").join(groups, "id", "left")
    met = met.select("hub", "id", "united", F.coalesce("component_id", "id").alias("own"))
    sizes = met.groupBy("hub", "own").agg(F.count("*").alias("rows"), F.sum("united").alias("weight"))
    largest = sizes.groupBy("hub").agg(
        F.max_by("own", F.struct("rows", "own")).alias("main"),
        F.count("*").alias("groups"),
        F.ceil(F.sum("weight") / BLOCK_SHINGLES).cast("int").alias("blocks"),
    )
    met = met.join(largest.where("groups > 1"), "hub")
    block = F.pmod(F.xxhash64("id"), "blocks").cast("int")
    probes = met.where("own != main").select("hub", block.alias("block"), F.lit(0).alias("role"), "id")
    others = met.select("hub", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(1).alias("role"), "id")
    rows = probes.union(others).join(sets, "id").repartition("hub", "block").sortWithinPartitions("hub", "block", "role", "id")
    return rows.mapInArrow(_links_in_blocks, "a long, b long")


class _Probes:
    """An index over the shingle sets of one block."""

    def __init__(self, ids: list[int], sets: list[np.ndarray]):
        self.ids, self.sizes = np.array(ids), np.array([len(s) for s in sets])
        values, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(values, kind="stable")
        self.values, self.owners, self.groups = values[order], owners[order], np.arange(len(sets))

    def links(self, own_id: int, own: np.ndarray) -> np.ndarray:
        """One linked probe from each group of probes not yet joined; joins them."""
        first, last = np.searchsorted(self.values, own, "left"), np.searchsorted(self.values, own, "right")
        counts = last - first
        places = np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)
        shared = np.bincount(self.owners[places], minlength=len(self.ids))
        near = (100 * shared >= PERCENT * (len(own) + self.sizes - shared)) & (self.ids != own_id)
        joined, at = np.unique(self.groups[near], return_index=True)
        if len(joined) > 1:
            self.groups[np.isin(self.groups, joined)] = joined[0]
        return self.ids[near][at]


def _links_in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by block, a block's probes (role 0) before the documents to compare."""
    key, ids, sets, probes = None, [], [], None
    for batch in batches:
        lists, found = batch.column("shingles"), []
        values, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
        columns = (batch.column(c).to_pylist() for c in ("hub", "block", "role", "id"))
        for i, (hub, block, role, own_id) in enumerate(zip(*columns, strict=True)):
            if key != (hub, block):
                key, ids, sets, probes = (hub, block), [], [], None
            own = values[ends[i] : ends[i + 1]]
            if role == 0:
                ids.append(own_id)
                sets.append(own.copy())
            elif ids:
                probes = probes or _Probes(ids, sets)
                found += [(own_id, other) for other in probes.links(own_id, own).tolist()]
        yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in found], pa.int64()) for k in (0, 1)], ["a", "b"])
