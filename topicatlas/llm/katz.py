"""A word-pair language model with Katz backoff.

P(w | h) is the discounted count of the pair over the count of its context h
where the pair was seen, else alpha(h) * P(w).  Good-Turing discounts lower
small counts; alpha(h) gives the freed mass to unseen words so that every
context's probabilities sum to one.  P(w) is discounted the same way; its
freed mass goes to the one unknown word.

Documents are taken in chunks of some million words.  A chunk asks once for
each of its distinct words and pairs, however often its documents use them.
Requests travel as packed blocks to the bucket of the counts table that holds
their keys, and only the counts travel back, in the same order.  Words and
pairs are known by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topicatlas.llm.storage import write_and_reread
from topicatlas.llm.words import hashes, ngrams, words

START, END = 1, 2  # stand before the first and after the last word
SMALL = 5  # counts up to this are discounted
#: Added to every context's count, so that some mass is always left for unseen words.
SPARE = 0.5
#: Tokens after which a chunk ends (with its document), and tokens for each bucket of counts.
CHUNK_TOKENS = BUCKET_TOKENS = 2_000_000

WORDS, PAIRS = 0, 1


def _pack(numbers: np.ndarray) -> bytes:
    """Compressed whole numbers; bytes of equal weight stand together, as the high ones are mostly zero."""
    return zstandard.compress(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes())


def _unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()


def _pack_sorted(keys: np.ndarray) -> bytes:
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data), dtype=np.uint64)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per chunk: its documents, its distinct words, and its tokens as places among these."""
    ids, held, tokens, total, kind = [], [], [], 0, None

    def row() -> pa.RecordBatch:
        vocabulary, places = np.unique(np.concatenate(tokens), return_inverse=True)
        lists = [pa.array([ids], pa.list_(kind)), pa.array([held]), pa.array([[len(t) for t in tokens]], pa.list_(pa.int64()))]
        return pa.RecordBatch.from_arrays([*lists, pa.array([_pack_sorted(vocabulary)]), pa.array([_pack(places)])], ["ids", "held_out", "sizes", "vocabulary", "tokens"])

    for batch in batches:
        kind = batch.schema.field("id").type
        for key, out, text in zip(*(batch.column(c) for c in ("id", "held_out", "text")), strict=True):
            ids.append(key.as_py())
            held.append(out.as_py())
            tokens.append(np.concatenate([[START], hashes(words(text.as_py())), [END]]).astype(np.uint64))
            total += len(tokens[-1])
            if total >= CHUNK_TOKENS:
                yield row()
                ids, held, tokens, total = [], [], [], 0
    if ids:
        yield row()


def _one_by_one(work: Callable[[dict], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Runs `work` on each chunk's row, with no more than one chunk unpacked at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield from work(batch.slice(i, 1).to_pylist().pop())

    return run


class _Chunk:
    """The tokens of a chunk's row and its distinct pairs of successive tokens."""

    def __init__(self, row: dict) -> None:
        self.vocabulary, self.tokens = _unpack_sorted(row["vocabulary"]), _unpack(row["tokens"]).astype(np.int32)
        self.owner = np.repeat(np.arange(len(row["sizes"]), dtype=np.int32), row["sizes"])  # each token's document
        self.at = np.flatnonzero(self.owner[1:] == self.owner[:-1]).astype(np.int32)  # where a pair begins
        self.pairs, first, pair = np.unique(ngrams(self.vocabulary[self.tokens], 2)[self.at], return_index=True, return_inverse=True)
        self.pair = pair.astype(np.int32)
        self.context, self.word = self.tokens[self.at[first]], self.tokens[self.at[first] + 1]


def _requests(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For every chunk and bucket a block of the chunk's keys there, with their counts in its training documents."""

    def requests(row: dict) -> Iterator[pa.RecordBatch]:
        chunk, trained = _Chunk(row), ~np.array(row["held_out"])
        used = (chunk.tokens[trained[chunk.owner]], chunk.pair[trained[chunk.owner[chunk.at]]])
        for kind, keys, places in zip((WORDS, PAIRS), (chunk.vocabulary, chunk.pairs), used, strict=True):
            counts = np.bincount(places, minlength=len(keys))
            found, starts = np.unique((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32), return_index=True)
            ends = [*starts[1:], len(keys)]
            blocks = [
                {"chunk": row["chunk"], "kind": kind, "bucket": int(b), "keys": _pack_sorted(keys[i:j]), "counts": _pack(counts[i:j])}
                for b, i, j in zip(found, starts, ends, strict=True)
            ]
            yield pa.RecordBatch.from_pylist(blocks, pa.schema({"chunk": pa.int64(), "kind": pa.int32(), "bucket": pa.int64(), "keys": pa.binary(), "counts": pa.binary()}))

    return _one_by_one(requests)


def _count(blocks: pa.Table) -> pa.Table:
    """Answers a bucket's blocks with each key's count in all of them.

    One of the blocks that hold a key owns it; the lowest bit says so.
    `frequencies` has how many owned keys have each count, the last those of
    any larger one, and `total` the sum of their counts.
    """
    keys = [_unpack_sorted(b) for b in blocks["keys"].to_pylist()]
    distinct, first, places = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    counts = np.bincount(places, np.concatenate([_unpack(b) for b in blocks["counts"].to_pylist()])).astype(np.int64)
    owned = np.zeros(len(places), bool)
    owned[first] = True
    answers, frequencies, totals = [], [], []
    for places, own in zip(*(np.split(x, np.cumsum([len(k) for k in keys])[:-1]) for x in (places, owned)), strict=True):
        answers.append(_pack(counts[places] * 2 + own))
        of = counts[places[own & (distinct[places] != START)]]
        frequencies.append(np.bincount(np.minimum(of, SMALL + 2), minlength=SMALL + 3).tolist())
        totals.append(int(of.sum()))
    return pa.table({**{c: blocks[c] for c in ("chunk", "kind", "bucket")}, "answer": answers, "frequencies": frequencies, "total": totals})


def discounts(frequencies: dict[int, int]) -> list[float]:
    """Katz's factor for each count from 1 to 5, from how many items have each count.

    Where the frequencies of counts are too irregular for Good-Turing, the
    factor is c / (c + 1/2).
    """
    n = [0, *(frequencies.get(c, 0) for c in range(1, SMALL + 2))]
    tail = (SMALL + 1) * n[SMALL + 1] / n[1] if n[1] else 1.0
    found = []
    for c in range(1, SMALL + 1):
        factor = ((c + 1) * n[c + 1] / (c * n[c]) - tail) / (1 - tail) if n[c] and tail < 1 else 0.0
        found.append(factor if 0 < factor < 1 else c / (c + 0.5))
    return found


class _Discounted:
    """Figures of all words or of all pairs of the training documents."""

    def __init__(self, counted: Row | None) -> None:
        frequencies = list(counted["frequencies"]) if counted else [0] * (SMALL + 3)
        self.total, self.distinct = counted["total"] if counted else 0, sum(frequencies[1:])
        self.factors = np.array([0.0, *discounts(dict(enumerate(frequencies))), 1.0])
        self.freed = sum(n * c * (1 - self.factors[c]) for c, n in enumerate(frequencies[: SMALL + 1]))

    def lower(self, counts: np.ndarray) -> np.ndarray:
        return counts * self.factors[np.minimum(counts, SMALL + 1)]


def _scores(single: _Discounted, double: _Discounted, unknown: float, schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Scores each chunk's documents but for alpha, and sums up the contexts of the pairs it owns.

    A document's row names the context of each pair that needs alpha.  A
    context's row has its count, and over its owned pairs the sums of
    discounted counts and of the words' own probabilities.
    """

    def scores(row: dict) -> Iterator[pa.RecordBatch]:
        chunk, n = _Chunk(row), len(row["ids"])
        blocks = sorted(row["answers"], key=lambda b: (b["kind"], b["bucket"]))
        of_words, of_pairs = (np.concatenate([_unpack(b["answer"]) for b in blocks if b["kind"] == kind]).astype(np.int64) for kind in (WORDS, PAIRS))
        count, pair_count = of_words >> 1, of_pairs >> 1
        p = single.lower(count) / (single.total + SPARE)
        lowered, seen = double.lower(pair_count), pair_count > 0
        chance = np.log10(np.where(seen, lowered / (count[chunk.context] + SPARE), np.where(count > 0, p, unknown)[chunk.word]))
        base = np.log10((count + 1) / (single.total + single.distinct + 1))

        owner, word = chunk.owner[chunk.at], chunk.tokens[chunk.at + 1]
        backed = np.flatnonzero((~seen & (count[chunk.context] > 0))[chunk.pair])
        contexts = chunk.vocabulary[chunk.context[chunk.pair[backed]]].view(np.int64)
        ends = np.searchsorted(owner[backed], np.arange(n + 1))
        documents = {
            "id": pa.array(row["ids"], schema.field("id").type),
            "held_out": row["held_out"],
            "n_tokens": np.bincount(owner, minlength=n),
            "n_known": np.bincount(owner[count[word] > 0], minlength=n),
            "base_score": np.bincount(owner, base[word], n),
            "score": np.bincount(owner, chance[chunk.pair], n),
            "backed": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(contexts)),
        }
        own = np.flatnonzero(seen & (of_pairs & 1 > 0))
        kept, covered = (np.bincount(chunk.context[own], x, len(count)) for x in (lowered[own], p[chunk.word[own]]))
        there = np.flatnonzero(kept)
        masses = {"context": chunk.vocabulary[there].view(np.int64), "context_count": count[there], "kept": kept[there], "covered": covered[there]}
        for part in (documents, masses):
            size = len(next(iter(part.values())))
            yield pa.RecordBatch.from_arrays([pa.array(part[f.name], f.type) if f.name in part else pa.nulls(size, f.type) for f in schema], schema=schema)

    return _one_by_one(scores)


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text under a model of the documents not held out.

    Held out are those whose crc32 of the id, as text, leaves 2 modulo 7.
    Tokens are the words and one end per text.  Returns the id, held_out,
    n_tokens, n_known (tokens seen in training), train_tokens, base_score (an
    add-one model of single tokens) and score.

    Rows of equal ids, null included (never held out), are scored together and
    returned once.  Null and empty texts consist of their end.  Other columns
    are ignored.
    """
    held = F.coalesce(F.crc32(F.col(id_col).cast("string")) % 7 == 2, F.lit(False))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), held.alias("held_out"))
    kind = texts.schema["id"].dataType
    chunks = texts.mapInArrow(_chunks, f"ids array<{kind.simpleString()}>, held_out array<boolean>, sizes array<long>, vocabulary binary, tokens binary")
    chunks = write_and_reread(chunks.withColumn("chunk", F.monotonically_increasing_id()), "text-chunks")

    tokens = chunks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    requests = chunks.mapInArrow(_requests(tokens // BUCKET_TOKENS + 1), "chunk long, kind int, bucket long, keys binary, counts binary")
    counts = requests.groupBy("kind", "bucket").applyInArrow(_count, "chunk long, kind int, bucket long, answer binary, frequencies array<long>, total long")
    counts = write_and_reread(counts, "word-and-pair-counts")
    sums = F.array(*(F.sum(F.col("frequencies")[c]) for c in range(SMALL + 3)))
    figures = {r["kind"]: r for r in counts.groupBy("kind").agg(sums.alias("frequencies"), F.sum("total").alias("total")).collect()}
    single, double = _Discounted(figures.get(WORDS)), _Discounted(figures.get(PAIRS))
    unknown = float((SPARE + single.freed) / (single.total + SPARE))

    answers = counts.groupBy("chunk").agg(F.collect_list(F.struct("kind", "bucket", "answer")).alias("answers"))
    columns = f"id {kind.simpleString()}, held_out boolean, n_tokens long, n_known long, base_score double, score double, backed array<long>, context long, context_count long, kept double, covered double"
    schema = to_arrow_schema(StructType.fromDDL(columns))
    parts = write_and_reread(chunks.join(answers, "chunk").mapInArrow(_scores(single, double, unknown, schema), columns), "text-scores")

    masses = parts.where("context is not null").groupBy("context").agg(F.max("context_count").alias("n"), F.sum("kept").alias("kept"), F.sum("covered").alias("covered"))
    alpha = (1 - F.col("kept") / (F.col("n") + SPARE)) / F.greatest(1 - F.col("covered"), F.lit(unknown))
    alphas = write_and_reread(masses.select("context", F.log10(alpha).alias("alpha")), "backoff-weights")

    scored = parts.where("n_tokens is not null")
    backed = scored.select("id", "held_out", F.explode("backed").alias("context")).join(alphas, "context")
    weights = backed.select("id", "held_out", *(F.lit(0).cast("long").alias(c) for c in ("n_tokens", "n_known")), F.lit(0.0).alias("base_score"), F.col("alpha").alias("score"))
    found = scored.select(weights.columns).unionByName(weights).groupBy("id", "held_out")
    return found.agg(*(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score"))).select(
        F.col("id").alias(id_col), "held_out", "n_tokens", "n_known", F.lit(single.total).cast("long").alias("train_tokens"), "base_score", "score"
    )
