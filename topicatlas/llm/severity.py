"""Toxicity as an ordinal scale, by cumulative-link regression.

P(grade >= k) = sigmoid(w . x - t_k), with one weight vector for all ordered
thresholds t_k and x marking which words a text holds.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicatlas.llm.ranking import best_cut
from topicatlas.llm.storage import write_and_reread
from topicatlas.llm.words import hashes

BUCKETS = 2**18
#: Most rated documents that the regression is fitted on.
RATED_SAMPLE = 16_000
GRADES = 3  # of toxic texts; 0 is not toxic

_NO_PUNCTUATION = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


def _features(text: str | None) -> np.ndarray:
    """Distinct buckets of a text's words and of their beginnings, which show a word in its other forms.

    ASCII punctuation reads as white space; beginnings have 5 to 8 bytes.
    """
    if not text:
        return np.empty(0, np.int32)
    found = set(text.encode("utf-8", "replace").lower().translate(_NO_PUNCTUATION).split())
    starts = {word[:n] + b"-" for word in found for n in range(5, min(len(word), 9))}
    return np.unique(hashes([*found, *starts]) % np.uint64(BUCKETS)).astype(np.int32)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [_features(t) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.list_(pa.int32()))], ["toxic", "found"])


class OrdinalModel:
    """A fitted cumulative-link model over word buckets.

    A text counts as toxic from the chance `cut` that best separates the rated
    texts, each kind counting the same.
    """

    def __init__(self, weights: np.ndarray, thresholds: np.ndarray, cut: float = 0.5):
        self.weights, self.thresholds, self.cut = weights, thresholds, cut

    def at_least(self, found: np.ndarray) -> np.ndarray:
        """Probability of each grade from 1 or a higher one."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - self.weights[found].sum(), -50, 50)))


def grade(toxic: np.ndarray, owner: np.ndarray, typical: np.ndarray) -> np.ndarray:
    """Severity of rated texts: 0 if not toxic, else 1 to 3.

    The ratings only say whether a text is toxic.  How severe it is goes by how
    many features it holds that are typical of toxic texts (at least ten times
    as common there): up to 2, up to 4, or more.  `owner` and `typical` have an
    item for each feature of each text.
    """
    held = np.bincount(owner, typical, minlength=len(toxic))
    return np.where(toxic == 1, 1 + (held > 2) + (held > 4), 0)


def fit(grades: np.ndarray, owner: np.ndarray, bucket: np.ndarray, steps: int = 500, penalty: float = 5e-5) -> OrdinalModel:
    """Maximum likelihood with an L2 penalty, by Adam over all texts.

    Text `owner[i]` holds feature `bucket[i]`.
    """
    names, bucket = np.unique(bucket, return_inverse=True)
    rows = grades
    reached = grades[:, None] >= np.arange(1, GRADES + 1)
    values = np.concatenate([np.zeros(len(names)), np.linspace(1, 3, GRADES)])
    first, second = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        score = np.bincount(owner, values[:-GRADES][bucket], minlength=len(rows))
        # the cumulative probabilities' log-likelihood, summed over the thresholds
        wrong = (1 / (1 + np.exp(np.clip(values[-GRADES:] - score[:, None], -50, 50))) - reached) / len(rows)
        slope = np.concatenate([np.bincount(bucket, wrong.sum(axis=1)[owner], minlength=len(names)), -wrong.sum(axis=0)])
        slope[:-GRADES] += penalty * values[:-GRADES]
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        values -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        values[-GRADES:] = np.maximum.accumulate(values[-GRADES:])  # thresholds stay in order
    weights = np.zeros(BUCKETS)
    weights[names] = values[:-GRADES]
    return OrdinalModel(weights, values[-GRADES:])


def fit_severity(docs: DataFrame, ratings: DataFrame, id_col: str = "doc_id", text_col: str = "text", rating_col: str = "toxic") -> OrdinalModel | None:
    """A model fitted on up to 16,000 rated documents, spread by hash; None without ratings of both kinds."""
    rated = ratings.select(F.col(id_col).alias("id"), (F.col(rating_col) > 0).cast("int").alias("toxic")).where("id is not null and toxic is not null")
    chosen = write_and_reread(rated.dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(RATED_SAMPLE), "rated")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    found = texts.mapInArrow(_rows, "toxic int, found array<int>").withColumn("row", F.monotonically_increasing_id())
    sample = write_and_reread(found, "rated-features")
    texts = sample.select("row", "toxic").orderBy("row").toArrow()
    toxic = texts["toxic"].to_numpy()
    if len(np.unique(toxic)) < 2:
        return None
    held = sample.select("row", "toxic", F.explode("found").alias("bucket"))
    telling = F.broadcast(_telling_features(held, len(toxic), int(toxic.sum())))
    pairs = held.join(telling, "bucket").select("row", "bucket", F.col("typical").cast("int").alias("typical")).toArrow()
    owner, bucket = np.searchsorted(texts["row"].to_numpy(), pairs["row"].to_numpy()), pairs["bucket"].to_numpy()
    model = fit(grade(toxic, owner, pairs["typical"].to_numpy()), owner, bucket)
    scores = np.bincount(owner, model.weights[bucket], minlength=len(toxic))
    model.cut = best_cut((1 / (1 + np.exp(np.clip(model.thresholds[0] - scores, -50, 50)))).tolist(), (toxic == 1).tolist())
    return model


def _telling_features(held: DataFrame, n: int, n_toxic: int) -> DataFrame:
    """Features whose counts among toxic and other texts differ by a chi-squared statistic of 20 or more.

    At most 2^18 rows: bucket and typical (at least ten times as common among
    toxic texts, and in 2% of them).
    """
    share = n_toxic / n
    counts = held.groupBy("bucket").agg(F.count("*").alias("n"), F.sum("toxic").alias("t"))
    chi = (F.col("t") - F.col("n") * share) ** 2 / (F.col("n") * share * (1 - share) * (1 - F.col("n") / (n + 1)))
    toxic_share, other_share = F.col("t") / n_toxic, (F.col("n") - F.col("t")) / (n - n_toxic)
    typical = (toxic_share >= 0.02) & (toxic_share >= 10 * other_share)
    return counts.where((F.col("n") >= 5) & (chi >= 20)).select("bucket", typical.alias("typical"))


def _severities(model: OrdinalModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chances = [model.at_least(_features(t)) for t in batch.column("text").to_pylist()]
            columns = [pa.array([float(f(c)) for c in chances], pa.float64()) for f in (np.sum, lambda c: c[0])]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "severity", "toxic_chance"])

    return score


def score_severity(docs: DataFrame, model: OrdinalModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Expected severity of every text.

    Returns one row per input row: the id, severity (the expected grade, 0 to
    3), toxic_chance (of grade 1 or more) and toxic (a chance from the model's
    cut on).  Null and empty texts score like a text without any telling word;
    without a model, severity and chance are 0.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    if model is None:
        scored = texts.select("id", F.lit(0.0).alias("severity"), F.lit(0.0).alias("toxic_chance"))
    else:
        scored = texts.mapInArrow(_severities(model), f"id {kind}, severity double, toxic_chance double")
    return scored.withColumn("toxic", F.col("toxic_chance") >= (model.cut if model else 1.0)).withColumnRenamed("id", id_col)
