"""The placed texts closest in wording to each new one.

A text is a vector of its words' weights, rare words weighing most.  Common words
link almost every new text with almost every placed one, so the pairs are never
listed.  Both sides are packed into blocks of some thousand texts, and every block
of new texts meets every block of placed ones in a task that keeps only each text's
best neighbours there.  The work grows with the number of pairs, but what is
stored or shuffled doesn't, and no neighbour is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from topicatlas import tables
from topicatlas.operators.wording import words_in
from topicatlas.sources.sinks import materialize

#: Texts in a block of new and of placed ones.
NEW_BLOCK, PLACED_BLOCK = 4096, 32768
#: Similarities are compared to this many decimals.
DECIMALS = 9
#: A word that this share of a block's texts hold has a weight stored for each of them.
COMMON = 0.25
#: New texts whose common words are compared at once.
TOGETHER = 64
#: Similarities among which the best are looked for first.
STRIPE = 64


def word_weights(texts: DataFrame) -> DataFrame:
    """Each text's words as a vector of length 1: sub_id, placed, word, weight.

    A word weighs its occurrences times ln(N / d), for N texts and d that hold
    it.  Words that all texts hold weigh nothing and are left out.
    """
    known = texts.where("abstract is not null").select("sub_id", F.col("topic_id").isNotNull().alias("placed"), "abstract")
    counts = known.select("sub_id", "placed", F.explode(words_in(F.col("abstract"))).alias("word"))
    counts = counts.groupBy("sub_id", "placed", "word").agg(F.count("*").alias("times"))
    counts = materialize(counts, tables.new_output_dir(texts.sparkSession, "text-words"))
    held = counts.groupBy("word").agg(F.count("*").alias("texts")).crossJoin(F.broadcast(known.agg(F.count("*").alias("all"))))
    rare = held.where(F.col("texts") < F.col("all")).select("word", F.ln(F.col("all") / F.col("texts")).alias("rarity"))
    raw = counts.join(rare, "word").withColumn("raw", F.col("times") * F.col("rarity"))
    length = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(W.partitionBy("sub_id")))
    return raw.select("sub_id", "placed", "word", (F.col("raw") / length).alias("weight"))


def _pack(texts: pa.Table) -> pa.Table:
    """A block's texts in one row: their ids, ascending, and text, word and weight of each entry, by word."""
    ids, text = np.unique(texts["sub_id"].to_numpy(), return_inverse=True)
    words, weights = texts["word"].to_numpy(), texts["weight"].to_numpy()
    order = np.lexsort((text, words))
    packed = {"ids": ids, "texts": text[order].astype(np.int32), "words": words[order], "weights": weights[order]}
    return pa.table({name: pa.array([values.tobytes()], pa.binary()) for name, values in packed.items()})


def _blocks(weights: DataFrame, size: int, prefix: str) -> DataFrame:
    """The texts in rows of about `size`, each in a file of its own, so that tasks can share them out."""
    count = max(1, round((weights.agg(F.approx_count_distinct("sub_id")).first()[0] or 0) / size))
    entries = weights.select(F.pmod(F.xxhash64("sub_id"), F.lit(count)).alias("block"), "sub_id", F.xxhash64("word").alias("word"), "weight")
    packed = entries.groupBy("block").applyInArrow(_pack, "ids binary, texts binary, words binary, weights binary")
    path = tables.new_output_dir(weights.sparkSession, f"{prefix}-texts")
    packed.write.option("maxRecordsPerFile", 1).parquet(path)
    stored = weights.sparkSession.read.parquet(path)
    return stored.select(*(F.col(c).alias(f"{prefix}_{c}") for c in stored.columns))


def _best(similarities: np.ndarray, k: int) -> np.ndarray:
    """Places of the `k` largest positive values, the first of equal ones."""
    peaks = np.maximum.reduceat(similarities, np.arange(0, len(similarities), STRIPE))
    # The k-th highest peak is no higher than the k-th value.
    least = np.partition(peaks, -k)[-k] if len(peaks) >= k else 0.0
    near = np.flatnonzero(similarities >= least - 10.0**-DECIMALS)
    rounded = np.round(similarities[near], DECIMALS)
    near, rounded = near[rounded > 0], rounded[rounded > 0]
    return near[np.argsort(-rounded, kind="stable")[:k]]


def _compare(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each text of a new block its `k` nearest in a placed block."""

    def nearest(row: dict[str, bytes]) -> pa.RecordBatch:
        kinds = {"ids": np.int64, "texts": np.int32, "words": np.int64, "weights": np.float64}
        new, placed = ({c: np.frombuffer(row[f"{side}_{c}"], kind) for c, kind in kinds.items()} for side in ("new", "placed"))
        size = len(placed["ids"])
        words, starts = np.unique(placed["words"], return_index=True)
        ends = np.append(starts[1:], len(placed["words"]))
        common = np.flatnonzero(ends - starts > COMMON * size)
        row_of = np.full(len(words), -1)
        row_of[common] = np.arange(len(common))
        full = np.zeros((len(common), size))
        for i, word in enumerate(common):
            full[i, placed["texts"][starts[word] : ends[word]]] = placed["weights"][starts[word] : ends[word]]

        at = np.minimum(np.searchsorted(words, new["words"]), len(words) - 1)
        shared = np.flatnonzero(words[at] == new["words"])
        shared = shared[np.argsort(new["texts"][shared], kind="stable")]
        bounds = np.searchsorted(new["texts"][shared], np.arange(len(new["ids"]) + 1))
        holders, found = placed["texts"].astype(np.intp), []
        for first in range(0, len(new["ids"]), TOGETHER):
            texts = np.arange(first, min(first + TOGETHER, len(new["ids"])))
            here = shared[bounds[first] : bounds[texts[-1] + 1]]
            here = here[row_of[at[here]] >= 0]
            of_common = np.zeros((len(texts), len(common)))
            of_common[new["texts"][here] - first, row_of[at[here]]] = new["weights"][here]
            for text, similarities in zip(texts, of_common @ full, strict=True):
                rarer = shared[bounds[text] : bounds[text + 1]]
                rarer = rarer[row_of[at[rarer]] < 0]
                lists = [(slice(starts[w], ends[w]), x) for w, x in zip(at[rarer], new["weights"][rarer], strict=True)]
                if lists:
                    similarities += np.bincount(np.concatenate([holders[s] for s, _ in lists]), np.concatenate([placed["weights"][s] * x for s, x in lists]), size)
                best = _best(similarities, k)
                found.append((np.full(len(best), new["ids"][text]), placed["ids"][best], similarities[best]))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], ["sub_id", "neighbor_id", "similarity"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield nearest({c: batch.column(c)[i].as_buffer() for c in batch.schema.names})

    return run


def related_texts(submissions: DataFrame, k: int = 5) -> DataFrame:
    """The `k` placed texts most similar to each new one: sub_id, neighbor_id, rank, similarity.

    Rows with a topic_id are placed, the others new.  Similarity is the cosine
    of the word weights, rounded to nine decimals; ties go to the lower id.
    Texts that share no word are no neighbours, and null ones take no part.
    """
    weights = materialize(word_weights(submissions), tables.new_output_dir(submissions.sparkSession, "text-weights")).where("sub_id is not null")
    new, placed = _blocks(weights.where("not placed"), NEW_BLOCK, "new"), _blocks(weights.where("placed"), PLACED_BLOCK, "placed")
    found = placed.crossJoin(new).mapInArrow(_compare(k), "sub_id long, neighbor_id long, similarity double")
    found = found.withColumn("similarity", F.round("similarity", DECIMALS))
    rank = F.row_number().over(W.partitionBy("sub_id").orderBy(F.desc("similarity"), "neighbor_id")).cast("long")
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("sub_id", "neighbor_id", "rank", "similarity")
