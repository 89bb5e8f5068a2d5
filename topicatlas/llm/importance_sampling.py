"""Quality selection by importance resampling of hashed n-grams.

Two generative models count hashed words and word pairs: one over documents
rated good, one over all documents.  The log ratio of their probabilities is a
document's importance weight; adding Gumbel noise and taking the top k draws k
documents without replacement in proportion to the weights.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicatlas.llm.ranking import best_cut, kth_largest
from topicatlas.llm.storage import write_and_reread
from topicatlas.llm.words import hashes, ngrams

BUCKETS = 2**14
#: Target counts are smoothed as if each bucket had been seen this many times more at the raw rate.
PRIOR = 20
#: Most rated documents used to fit the target model and to choose how many to keep.
RATED_SAMPLE = 50_000
TOKEN = re.compile(r"\w+|[^\w\s]+")


def _features(text: str | None) -> np.ndarray:
    """Buckets of a text's tokens and successive pairs, of which all immediate repeats share one.

    Tokens are runs of letters and digits, and runs of other signs.
    """
    single = hashes([t.encode("utf-8", "replace") for t in TOKEN.findall(text.lower())])
    pairs = ngrams(single, 2)
    pairs[single[1:] == single[:-1]] = 0
    return (np.concatenate([ngrams(single, 1), pairs]) % np.uint64(BUCKETS)).astype(np.int64)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        for text, good in zip(batch.column("text").to_pylist(), batch.column("good").to_pylist(), strict=True):
            found = np.bincount(_features(text), minlength=BUCKETS) if text else 0
            totals[0] += found
            if good:
                totals[1] += found
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(totals[0]), pa.array(totals[1])], ["bucket", "all", "good"])


def _log_weights(ratios: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [float(ratios[_features(text)].sum()) if text else 0.0 for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sums, pa.float64())], ["id", "log_weight"])

    return score


def select_by_quality(
    docs: DataFrame, ratings: DataFrame, keep: int | None = None, id_col: str = "doc_id", text_col: str = "text", rating_col: str = "quality"
) -> DataFrame:
    """Documents drawn in proportion to how much they read like good ones.

    `ratings` has `id_col` and a 0/1 `rating_col`; of its rows with both, up to
    50,000 spread by hash are used: the good ones of one half fit the target
    model, while the raw model counts all documents.  `keep` is the number to
    draw; by default it is the number of documents above the log weight that
    best separates good from bad in the other half.

    Returns one row per input row: the id, log_weight, key (log weight plus
    Gumbel noise seeded by the id) and kept.  Null and empty texts weigh 1 (log
    weight 0).  Without ratings of both kinds, the default keeps all.  Rows
    with equal ids get equal noise; ties at the last place are all kept.  Other
    columns are ignored.
    """
    rated = ratings.select(F.col(id_col).alias("id"), (F.col(rating_col) > 0).alias("good")).where("id is not null and good is not null")
    rated = rated.dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(RATED_SAMPLE)
    rated = write_and_reread(rated.withColumn("fits", F.pmod(F.xxhash64("id", F.lit("half")), F.lit(2)) == 0), "rated")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counted = texts.join(F.broadcast(rated.where("fits")), "id", "left").mapInArrow(_counts, "bucket long, all long, good long")
    counts = np.zeros((2, BUCKETS))
    for row in counted.groupBy("bucket").agg(F.sum("all").alias("all"), F.sum("good").alias("good")).toLocalIterator():
        counts[:, row.bucket] = row["all"], row.good
    raw = (counts[0] + 1) / (counts[0].sum() + BUCKETS)
    prior = PRIOR * BUCKETS  # spread like the raw counts
    ratios = np.log((counts[1] / raw + prior) / (counts[1].sum() + prior))

    kind = texts.schema["id"].dataType.simpleString()
    noise = (F.shiftrightunsigned(F.xxhash64(F.lit("gumbel"), "id"), 11) + 0.5) * 2.0**-53
    scored = texts.mapInArrow(_log_weights(ratios), f"id {kind}, log_weight double").withColumn("key", F.col("log_weight") - F.log(-F.log(noise)))
    scored = write_and_reread(scored, "log-weights")
    if keep is None:
        sample = scored.join(F.broadcast(rated.where("not fits")), "id").select("log_weight", "good").limit(RATED_SAMPLE).toPandas()
        cut = best_cut(sample["log_weight"].tolist(), sample["good"].tolist())
        keep = scored.where(F.col("log_weight") >= cut).count() if np.isfinite(cut) else scored.count()
    last = kth_largest(scored, "key", min(keep, scored.count()))
    return scored.withColumn("kept", F.lit(False) if last is None else F.col("key") >= last).withColumnRenamed("id", id_col)
