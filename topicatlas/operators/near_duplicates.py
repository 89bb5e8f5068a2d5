"""Near-duplicate documents by MinHash with banded locality-sensitive hashing.

A document is the set of its 5-word shingles (words: lower-cased text split
on whitespace).  Similarity is the Jaccard index of two such sets.  Shingles are
kept as 64-bit hashes, since written out they take several times the texts' room.

Plan:

1. Documents with identical shingle sets form one class; pairs inside a
   class are exact duplicates (similarity 1).  Only one entry per class
   goes through the hashing, so a text copied many times costs one
   signature and no candidate blow-up.
2. Each class gets BANDS x ROWS min-hashes (64-bit xxhash of each shingle
   hash under a per-function seed, minimum over the set, as one grouped
   aggregate over the exploded shingles).  Each band of
   ROWS values is hashed to one bucket key.
3. Classes sharing a bucket key in any band are candidate pairs.  With
   8 bands of 5 rows a pair at similarity 0.9 is found with probability
   0.999, a pair at 0.3 with probability 0.02.
4. Every candidate pair's similarity is computed exactly from the sets, and
   only pairs at or above the threshold are kept, so no false pair is
   reported.
5. Class pairs expand to title pairs through the class membership table.

All steps are joins and aggregates on hashed keys; nothing is collected.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicatlas import tables
from topicatlas.functions.scalars import WHITESPACE_RUN
from topicatlas.sources.sinks import materialize

SHINGLE_WORDS = 5
BANDS = 8
ROWS = 5
THRESHOLD = 0.9


def words(text: Column) -> Column:
    """Lower-cased words of the text, split on any whitespace run.

    The text is trimmed of whitespace first, so the split yields no empty
    word (and an all-whitespace text none at all) without a per-word filter.
    """
    trimmed = F.regexp_replace(F.lower(text), f"^{WHITESPACE_RUN}|{WHITESPACE_RUN}$", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WHITESPACE_RUN))


def shingles(ws: Column, n: int = SHINGLE_WORDS) -> Column:
    """Distinct n-word shingles of a word array, each the words joined by one space.

    The word array is shifted n times and zipped, so the lambda sees only its
    own element: a lambda that sliced the outer array would re-evaluate that
    array per shingle once the optimizer inlines it.
    """
    count = F.greatest(F.size(ws) - n + 1, F.lit(0))
    shifted = [F.slice(ws, j + 1, count).alias(f"w{j}") for j in range(n)]
    zipped = F.arrays_zip(*shifted)
    return F.array_distinct(F.transform(zipped, lambda z: F.concat_ws(" ", *[z[f"w{j}"] for j in range(n)])))


def hashed_shingles(ws: Column, n: int = SHINGLE_WORDS) -> Column:
    """Distinct hashes of all runs of `n` successive words, ascending."""
    count = F.greatest(F.size(ws) - n + 1, F.lit(0))
    runs = F.arrays_zip(*(F.slice(ws, i + 1, count).alias(f"w{i}") for i in range(n)))
    return F.array_sort(F.array_distinct(F.transform(runs, lambda run: F.xxhash64(*(run[f"w{i}"] for i in range(n))))))


def band_keys(classes: DataFrame, key: str, shingle_set: str, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """(key, band, bucket key) rows: each band's `rows` min-hashes hashed to one key.

    The min-hashes are one grouped aggregate over the exploded shingles, so
    they run in generated code with a partial step per task.
    """
    exploded = classes.select(key, F.explode(shingle_set).alias("_s"))
    hashed = exploded.select(key, F.xxhash64("_s").alias("_h"))
    n = bands * rows
    mins = hashed.groupBy(key).agg(*[F.min(F.xxhash64("_h", F.lit(i))).alias(f"_m{i}") for i in range(n)])
    keys = F.array(*[F.xxhash64(F.lit(b), *[F.col(f"_m{b * rows + j}") for j in range(rows)]) for b in range(bands)])
    return mins.select(key, F.posexplode(keys).alias("_band", "_bkey"))


def jaccard(a: Column, b: Column) -> Column:
    """Jaccard index of two arrays holding distinct values."""
    inter = F.size(F.array_intersect(a, b))
    return inter / (F.size(a) + F.size(b) - inter)


def set_key(shingle_set: Column) -> Column:
    """A 64-bit key of a sorted shingle set; equal sets have equal keys."""
    return F.xxhash64(shingle_set)


def _classes(d: DataFrame, work: str) -> tuple[DataFrame, DataFrame]:
    """Classes of identical shingle sets, (_set_hash, shingles, _cls), and the
    membership of every document, (_cls, title).  Both are written under `work`.

    One partial aggregate per key keeps the least title and the least and
    greatest set; where the two sets are equal, every document of that key
    has that set, so its members are found by joining on the 64-bit key
    alone and no set is shuffled again.  Only keys shared by different sets
    are grouped by the set itself.
    """
    by_key = materialize(
        d.groupBy("_set_hash").agg(
            F.min("title").alias("_cls"),
            F.min("shingles").alias("shingles"),
            F.max("shingles").alias("_greatest"),
        ),
        os.path.join(work, "keys"),
    )
    clean = by_key.where(F.col("shingles") == F.col("_greatest"))
    shared = by_key.where(F.col("shingles") != F.col("_greatest")).select("_set_hash")
    shared_docs = d.join(shared, "_set_hash", "left_semi")
    shared_classes = shared_docs.groupBy("_set_hash", "shingles").agg(F.min("title").alias("_cls"))
    classes = materialize(
        clean.select("_set_hash", "shingles", "_cls").unionByName(shared_classes), os.path.join(work, "classes")
    )
    members = materialize(
        d.select("title", "_set_hash")
        .join(clean.select("_set_hash", "_cls"), "_set_hash")
        .select("_cls", "title")
        .unionByName(shared_docs.join(shared_classes, ["_set_hash", "shingles"]).select("_cls", "title")),
        os.path.join(work, "members"),
    )
    return classes, members


def near_duplicate_pairs(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    bands: int = BANDS,
    rows: int = ROWS,
    min_words: int = SHINGLE_WORDS,
    work_dir: str | None = None,
) -> DataFrame:
    """Unordered pairs of titles whose abstracts reach `threshold` Jaccard similarity.

    `docs` holds one row per document: title (non-null, distinct) and
    abstract.  Columns out: title_a < title_b, similarity (exact).  The
    shingle sets, classes and memberships are written once under `work_dir`
    (by default a fresh folder under the session's shared folder), since
    the hashing, the scoring and the expansion all read them.
    """
    work = work_dir or tables.new_output_dir(docs.sparkSession, "near_duplicates")
    d = docs.select("title", words("abstract").alias("_w")).where(F.size("_w") >= min_words)
    d = d.select("title", hashed_shingles(F.col("_w")).alias("shingles"))
    d = materialize(d.withColumn("_set_hash", set_key(F.col("shingles"))), os.path.join(work, "docs"))
    classes, members = _classes(d, work)

    keyed = band_keys(classes, "_cls", "shingles", bands, rows)
    a = keyed.select(F.col("_cls").alias("_a"), "_band", "_bkey")
    b = keyed.select(F.col("_cls").alias("_b"), "_band", "_bkey")
    cand = a.join(b, ["_band", "_bkey"]).where(F.col("_a") < F.col("_b")).select("_a", "_b").distinct()

    sets_a = classes.select(F.col("_cls").alias("_a"), F.col("shingles").alias("_sa"))
    sets_b = classes.select(F.col("_cls").alias("_b"), F.col("shingles").alias("_sb"))
    scored = (
        cand.join(sets_a, "_a")
        .join(sets_b, "_b")
        .select("_a", "_b", jaccard(F.col("_sa"), F.col("_sb")).alias("similarity"))
        .where(F.col("similarity") >= F.lit(threshold))
    )

    ma = members.select(F.col("_cls").alias("_a"), F.col("title").alias("_ta"))
    mb = members.select(F.col("_cls").alias("_b"), F.col("title").alias("_tb"))
    across = scored.join(ma, "_a").join(mb, "_b").select(
        F.least("_ta", "_tb").alias("title_a"), F.greatest("_ta", "_tb").alias("title_b"), "similarity"
    )
    inside = (
        members.alias("l")
        .join(members.alias("r"), "_cls")
        .where(F.col("l.title") < F.col("r.title"))
        .select(F.col("l.title").alias("title_a"), F.col("r.title").alias("title_b"), F.lit(1.0).alias("similarity"))
    )
    return across.unionByName(inside)
