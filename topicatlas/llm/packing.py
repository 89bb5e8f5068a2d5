"""Packing documents into token sequences of one length.

Documents become tokens, and only those longer than a sequence are cut.  As
sequences differ just by the lengths they hold, they are planned over the
counts of the at most 2,048 lengths, however many documents there are: best fit
first, then a local search that moves documents between underfull sequences.
Every document then takes its length's next free place in the plan.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from topicatlas.llm.storage import write_and_reread

SEQUENCE_TOKENS = 2048
END_TOKEN = 0
#: Exchanges that the local search tries at most; each takes about a millisecond.
SEARCH_STEPS = 20_000
BATCH_TOKENS = 2_000_000

#: How byte-level BPE splits a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@lru_cache(1)
def load_tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a `tokenizers` JSON file, with the same ids.

    The file writes each byte as a printable sign: printable Latin-1 characters
    stand for themselves, the other bytes for the characters from U+0100 on.
    """
    with open(path, encoding="utf-8") as f:
        stored = json.load(f)
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    signs = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(own)))}
    ranks = {bytes(signs[c] for c in token): i for token, i in stored["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def tokenize(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """The tokens of every document, cut into pieces no longer than a sequence.

    Returns doc_id, piece (from 0), start (tokens of the document before the
    piece), length and ids (little-endian unsigned 32-bit).  Token 0 ends every
    document.  All pieces but the first are as long as a sequence.  A null text
    is an empty one.  Null and repeated ids are fine; other columns are ignored.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_tokenizer(tokenizer).encode_to_numpy
        names, kinds = ["doc_id", "piece", "start", "length", "ids"], [pa.int32(), pa.int64(), pa.int64(), pa.binary()]
        for batch in batches:
            found, size = [], 0
            for i, text in enumerate(batch.column("text")):
                ids = np.append(encode(text.as_py() or "", allowed_special="all"), END_TOKEN).astype("<u4")
                ends = np.arange((len(ids) - 1) % sequence_tokens + 1, len(ids) + 1, sequence_tokens)
                for piece, (start, end) in enumerate(zip([0, *ends.tolist()], ends.tolist())):
                    found.append((i, piece, start, end - start, ids[start:end].tobytes()))
                size += len(ids)
                if size > BATCH_TOKENS or i == len(batch) - 1:
                    rows, *columns = zip(*found)
                    arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows)), *arrays], names)
                    found, size = [], 0

    slim = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return slim.mapInArrow(cut, f"doc_id {dict(slim.dtypes)['doc_id']}, piece int, start long, length long, ids binary")


Sequences = list[tuple[tuple[int, ...], int]]  # lengths held, descending, and how many sequences hold just these


def fewest_sequences(counts: dict[int, int], size: int) -> int:
    """A lower bound: whatever the packing, documents over half a sequence don't share one, and the rest needs room."""
    lengths = np.array(sorted(counts))
    number = np.array([counts[n] for n in lengths.tolist()])
    best = 0
    for least in [0, *lengths[lengths <= size // 2].tolist()]:
        large, middle = lengths > size - least, (lengths > size // 2) & (lengths <= size - least)
        small = (lengths >= least) & (lengths <= size // 2)
        over = (number * lengths)[small].sum() - (number * (size - lengths))[middle].sum()
        best = max(best, int(number[large | middle].sum() + max(0, -(-over // size))))
    return best


def best_fit(counts: dict[int, int], size: int) -> Sequences:
    """Longest documents first, each into the sequence with the least room that fits it."""
    by_room: dict[int, Sequences] = {}
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = next((r for r in range(length, size) if by_room.get(r)), size)
            held, many = by_room[room].pop() if room < size else ((), left)
            copies = min(room // length, left)
            used = min(many, left // copies)
            if used < many and room < size:
                by_room[room].append((held, many - used))
            by_room.setdefault(room - copies * length, []).append((held + (length,) * copies, used))
            left -= copies * used
    return [s for group in by_room.values() for s in group]


class _Underfull:
    """Sequences with room, and what each could give away for something longer."""

    def __init__(self, size: int):
        self.size, self.many, self.number, self.queue = size, {}, {}, []
        self.held: list[tuple[int, ...]] = []
        self.give, self.owner, self.rows = np.zeros(1024, int), np.zeros(1024, int), 0
        self.fill = np.zeros(1024, int)  # of the sequence in that row; 0: no longer there

    def add(self, held: tuple[int, ...], many: int) -> None:
        if not many:
            return
        self.many[held] = self.many.get(held, 0) + many
        heapq.heappush(self.queue, (sum(held), held))
        if self.many[held] > many:
            return
        options = np.unique((0, *held))
        if self.rows + len(options) > len(self.give):
            alive = np.flatnonzero(self.fill[: self.rows])
            room = np.zeros(len(alive) + len(options) + 1024, int)
            self.give, self.owner, self.fill = (np.concatenate([v[alive], room]) for v in (self.give, self.owner, self.fill))
            self.rows = len(alive)
            self.number = {self.held[o]: o for o in set(self.owner[: self.rows].tolist())}
        at = slice(self.rows, self.rows + len(options))
        self.give[at], self.owner[at], self.fill[at] = options, len(self.held), sum(held)
        self.rows += len(options)
        self.number[held] = len(self.held)
        self.held.append(held)

    def take(self, held: tuple[int, ...], many: int) -> None:
        self.many[held] -= many
        if not self.many[held]:
            del self.many[held]
            self.fill[: self.rows][self.owner[: self.rows] == self.number.pop(held)] = 0


def _swap(held: tuple[int, ...], out: tuple[int, ...], into: tuple[int, ...]) -> tuple[int, ...]:
    rest = list(held)
    for length in out:
        rest.remove(length)
    return tuple(sorted([*rest, *into], reverse=True))


def exchange(sequences: Sequences, size: int, fewest: int, steps: int = SEARCH_STEPS) -> Sequences:
    """Empties underfull sequences by exchanges with others.

    The emptiest sequence gives one or two documents for one shorter document
    or none, where the sum of squared fills rises most.  So room gathers until
    sequences are empty.  Ends at `fewest` sequences, when no exchange raises
    the sum, or after `steps`.
    """
    total = sum(many for _, many in sequences)
    done = [(held, many) for held, many in sequences if sum(held) == size]
    rest = _Underfull(size)
    for held, many in sequences:
        rest.add(held, many if sum(held) < size else 0)
    moves = True
    while steps and total > fewest:
        if not rest.queue:
            if not moves:
                break
            moves, rest.queue = False, sorted((sum(h), h) for h in rest.many)
            continue
        fill, held = heapq.heappop(rest.queue)
        if held not in rest.many:
            continue
        steps -= 1
        ways = {n: (n,) for n in held} | {x + y: (x, y) for i, x in enumerate(held) for y in held[i + 1 :]}
        sums = np.array(sorted(ways))
        give, fills = rest.give[: rest.rows], rest.fill[: rest.rows]
        fit = np.searchsorted(sums, give + size - fills, "right") - 1
        moved = sums[fit] - give
        gain = np.where((fit >= 0) & (fills > 0) & (moved > 0), moved * (fills - fill + moved), 0)
        if rest.many[held] == 1:
            gain[rest.owner[: rest.rows] == rest.number[held]] = 0
        best = int(np.argmax(gain))
        if gain[best] <= 0:
            continue
        moves = True
        other, out = rest.held[rest.owner[best]], ways[int(sums[fit[best]])]
        back = (int(give[best]),) if give[best] else ()
        used = rest.many[held] // 2 if other == held else min(rest.many[held], rest.many[other])
        rest.take(held, used)
        rest.take(other, used)
        if held in rest.many:
            heapq.heappush(rest.queue, (fill, held))
        for now in (_swap(held, out, back), _swap(other, back, out)):
            if sum(now) == size:
                done.append((now, used))
            elif now:
                rest.add(now, used)
            else:
                total -= used
    return done + list(rest.many.items())


def plan_sequences(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> Sequences:
    """As few sequences as the search finds for so many documents of each length."""
    return exchange(best_fit(counts, size), size, fewest_sequences(counts, size))


def _places(sequences: Sequences) -> np.ndarray:
    """Rows of length, the first of its documents, their first sequence and offset; sorted."""
    taken, rows, first = {}, [], 0
    for held, many in sequences:
        offset = 0
        for length in held:
            rows.append((length, taken.get(length, 0), first, offset))
            taken[length] = taken.get(length, 0) + many
            offset += length
        first += many
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds `nth`: how many earlier rows of the task have the same length."""
    seen: dict[int, int] = {}
    for batch in batches:
        lengths = batch.column("length").to_pandas()
        nth = lengths.groupby(lengths).cumcount() + lengths.map(seen).fillna(0).astype("int64")
        for length, n in lengths.value_counts().items():
            seen[length] = seen.get(length, 0) + n
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nth, pa.int64())], [*batch.schema.names, "nth"])


def pack(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Gives every piece a place: adds sequence_id and offset (in tokens, without gaps).

    `pieces` has `length`, from 1 to `sequence_tokens`; all its columns are
    kept.  Only counts by length reach the driver.  Equal rows are packed each
    for itself; an empty table gives an empty result.
    """
    schema = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    numbered = pieces.mapInArrow(_number, f"{schema}, nth long").withColumn("task", F.spark_partition_id())
    stored = write_and_reread(numbered, "pieces")
    parts = stored.groupBy("task", "length").agg(F.count("*").alias("rows"))
    counts = {r["length"]: r["rows"] for r in parts.groupBy("length").agg(F.sum("rows").alias("rows")).collect()}
    places = _places(plan_sequences(counts, sequence_tokens))
    keys = places[:, 0] << 48 | places[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, length.to_numpy() << 48 | rank.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": places[at, 2] + rank.to_numpy() - places[at, 1], "offset": places[at, 3]})

    earlier = W.partitionBy("length").orderBy("task").rowsBetween(W.unboundedPreceding, -1)
    parts = parts.select("task", "length", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    placed = stored.join(parts, ["task", "length"]).withColumn("at", place("length", F.col("before") + F.col("nth")))
    return placed.select(*(placed[c] for c in pieces.columns), "at.sequence_id", "at.offset")


def join_sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: sequence_id, ids and where in them documents begin."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    grouped = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    ids = F.aggregate("parts", F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"]))
    return grouped.select("sequence_id", ids.alias("ids"), F.col("parts.offset").alias("offsets"))
