"""Sampled SentencePiece segmentations and their exact decoding.

A text's segmentations form a lattice of vocabulary pieces.  Forward sums over
the lattice and a backward walk draw one of them with a probability in
proportion to the product of its pieces' weights.  Each row seeds its own
draws, so that a rerun gives the same pieces.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicatlas.llm.words import mix

SPACE = 0x2581  # the vocabulary's sign for a space
LITERAL = 0x110000  # that sign where the text itself holds it
BATCH_CHARACTERS = 1_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, base)]), dtype=np.uint64)


class _Table:
    """A map from 64-bit hashes to numbers from 0 for whole arrays; -1: none."""

    def __init__(self, values: dict[int, int]):
        self.keys, self.values = np.zeros(2**20 + 64, np.uint64), np.full(2**20 + 64, -1, np.int32)
        for key, value in values.items():
            slot = key >> 44
            while self.keys[slot]:
                slot += 1
            self.keys[slot], self.values[slot] = key, value

    def find(self, hashes: np.ndarray) -> np.ndarray:
        slots = (hashes >> np.uint64(44)).astype(np.int64)
        held = self.keys[slots]
        while len(on := np.flatnonzero((held != hashes) & (held != 0))):
            slots[on] += 1
            held[on] = self.keys[slots[on]]
        return np.where(held == hashes, self.values[slots], -1)


class PieceSampler:
    """Segmentations drawn from the vocabulary of a SentencePiece model.

    The vocabulary lists its pieces by falling frequency.  A piece at rank r
    weighs (r + 1) ** -`sharpness`, by Zipf's law near its relative frequency
    for sharpness 1; a higher value prefers frequent, long pieces more.
    Characters outside the vocabulary become their UTF-8 bytes' pieces.
    """

    def __init__(self, model_proto: bytes, sharpness: float = 1.0):
        model = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        bytes_at = {int(p[3:5], 16): i for i, p in enumerate(names) if model.is_byte(i)}
        plain = [i for i, p in enumerate(names) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        if any("\n" in names[i] or chr(SPACE) in names[i].lstrip(chr(SPACE)) for i in plain):
            raise ValueError("a piece spans a word's end or a line feed")
        self.byte_ids = np.array([bytes_at[b] for b in range(256)], np.int32)
        self.longest = max(len(names[i]) for i in plain)
        self.weights = np.zeros(len(names))
        self.weights[plain] = np.arange(2.0, len(plain) + 2) ** -sharpness
        found: dict[int, int] = {}
        for i in plain:  # beginnings of pieces lead on: number len(names)
            value = 0
            for n, character in enumerate(names[i], 1):
                value = ((value + ord(character) + 1) * int(_BASE)) % 2**64
                if n == len(names[i]):
                    found[value] = i
                else:
                    found.setdefault(value, len(names))
        self.table, self.leads_on = _Table(found), len(names)
        self.raw = [name.replace(chr(SPACE), " ").encode() for name in names]
        for value, i in bytes_at.items():
            self.raw[i] = bytes([value])

    def _lattice(self, codes: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Choices of the last piece up to each node: summed weights and ids by piece length.

        Nodes lie step by step: `firsts[k]` is the first of those after k
        characters, one for each segment of at least that length, the longest
        segments first.  `codes` has the last character before each node.
        """
        counts = np.diff(firsts)
        after = np.full(len(codes), -1, np.int64)  # the same segment's next node
        for step in range(1, len(counts) - 1):
            after[firsts[step] : firsts[step] + counts[step + 1]] = np.arange(firsts[step + 1], firsts[step + 2])
        weights, ids = np.zeros((self.longest, len(codes))), np.full((self.longest, len(codes)), -1, np.int32)
        at = np.arange(counts[0], len(codes))
        values = np.zeros(len(at), np.uint64)
        for n in range(self.longest):
            values = (values + codes[at].astype(np.uint64) + np.uint64(1)) * _BASE
            piece = self.table.find(values)
            whole = (piece >= 0) & (piece < self.leads_on)
            ids[n, at[whole]] = piece[whole]
            weights[n, at[whole]] = self.weights[piece[whole]] * 100.0 ** (n + 1)  # keeps sums near 1
            on = (piece >= 0) & (after[at] >= 0)
            at, values = after[at[on]], values[on]
        alone = np.flatnonzero(ids[0] < 0)  # no piece of its own: bytes
        ids[0, alone], weights[0, alone] = -2, 1e-4

        sums = np.ones(len(codes))
        for step in range(1, len(counts)):
            here, count, n = slice(firsts[step], firsts[step + 1]), counts[step], min(step, self.longest)
            for back in range(1, n + 1):
                weights[back - 1, here] *= sums[firsts[step - back] : firsts[step - back] + count]
            weights[:, here] = np.cumsum(weights[:, here], axis=0)
            totals = sums[here] = weights[-1, here]
            far = np.flatnonzero((totals < 1e-90) | (totals > 1e90))
            scale = totals[far].copy()
            for back in range(n if len(far) else 0):
                sums[firsts[step - back] + far] /= scale
        return np.ascontiguousarray(weights.T), ids

    def encode(self, texts: list[str], seeds: np.ndarray) -> list[np.ndarray]:
        """One sampled segmentation of each text; equal seeds and texts give equal pieces."""
        codes = np.frombuffer("".join([" " + t for t in texts]).encode("utf-32-le"), np.uint32).copy()
        if not len(codes):
            return []
        starts = np.cumsum([0] + [len(t) + 1 for t in texts])
        codes[codes == SPACE] = LITERAL
        codes[codes == ord(" ")] = SPACE
        space, feed = codes == SPACE, codes == ord("\n")
        cut = feed.copy()
        cut[1:] |= feed[:-1] | (space[1:] & ~space[:-1])
        cut[starts[:-1]] = True

        begins = np.flatnonzero(cut)
        sizes = np.diff(np.append(begins, len(codes)))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(codes.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(codes) - 1), dtype=np.uint64)])
        marks = (sums[begins + sizes] - sums[begins]) * _powers(_INVERSE, len(codes))[begins] + sizes.astype(np.uint64)
        _, first, which = np.unique(marks, return_index=True, return_inverse=True)
        order = np.argsort(-sizes[first], kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        lengths = sizes[first][order]
        counts = len(order) - np.searchsorted(lengths[::-1], np.arange(lengths[0] + 1), "left")
        firsts = np.concatenate([[0], np.cumsum(counts)])
        row, step = np.repeat(np.arange(len(order)), lengths), np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        laid = np.zeros(firsts[-1], np.uint32)
        laid[firsts[step + 1] + row] = codes[np.repeat(begins[first][order], lengths) + step]
        weights, ids = self._lattice(laid, firsts)

        drawn = np.full(len(codes), -1, np.int32)
        text_of = np.searchsorted(starts, begins, "right") - 1
        end, row, left = begins + sizes - 1, place[which], sizes
        seed, origin = seeds[text_of], starts[text_of]
        while len(end):
            chance = (mix(seed + (end - origin).astype(np.uint64) * _BASE) >> np.uint64(11)) * 2.0**-53
            node = firsts[left] + row
            choices = weights[node]
            length = np.minimum((choices <= (chance * choices[:, -1])[:, None]).sum(axis=1), self.longest - 1)
            drawn[end] = ids[length, node]
            end, left = end - length - 1, left - length - 1
            on = left > 0
            end, row, left, seed, origin = end[on], row[on], left[on], seed[on], origin[on]
        ascii_bytes = (drawn == -2) & (codes < 128)
        drawn[ascii_bytes] = self.byte_ids[codes[ascii_bytes]]
        return [self._with_bytes(drawn[a:b], codes[a:b]) for a, b in zip(starts[:-1], starts[1:], strict=True)]

    def _with_bytes(self, drawn: np.ndarray, codes: np.ndarray) -> np.ndarray:
        if not (drawn == -2).any():
            return drawn[drawn >= 0]
        parts, done = [], 0
        for i in np.flatnonzero(drawn == -2):
            character = chr(SPACE if codes[i] == LITERAL else codes[i]).encode()
            parts += [drawn[done:i], self.byte_ids[list(character)]]
            done = i + 1
        drawn = np.concatenate([*parts, drawn[done:]])
        return drawn[drawn >= 0]

    def decode(self, ids: np.ndarray) -> str:
        """The text that `ids` were drawn from."""
        raw = self.raw
        return b"".join([raw[i] for i in ids.tolist()])[1:].decode("utf-8")


@lru_cache(maxsize=1)
def _sampler(model: bytes, sharpness: float) -> PieceSampler:
    """Kept by a worker from task to task, with its cache."""
    return PieceSampler(model, sharpness)


def _encoder(model: bytes, sharpness: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = _sampler(model, sharpness)
        for batch in batches:
            sizes = np.cumsum([len(t or "") for t in batch.column("text").to_pylist()])
            cuts = np.flatnonzero(np.diff(sizes // BATCH_CHARACTERS)) + 1
            for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
                part = batch.slice(start, end - start)
                texts = part.column("text").to_pylist()
                seeds = [xxhash.xxh3_64_intdigest(str(k)) for k in part.column("id").to_pylist()]
                ids = sampler.encode([t or "" for t in texts], np.array(seeds, np.uint64))
                same = [None if t is None else sampler.decode(i) == t for i, t in zip(ids, texts, strict=True)]
                ids = [None if t is None else i for i, t in zip(ids, texts, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(ids, pa.list_(pa.int32())), pa.array([0 if i is None else len(i) for i in ids], pa.int64()), pa.array(same, pa.bool_())],
                    ["id", "pieces", "n_pieces", "lossless"],
                )

    return encode


def encode_pieces(docs: DataFrame, model_file: str, sharpness: float = 1.0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A sampled segmentation of every text.

    Returns one row per input row: the id, pieces array<int>, n_pieces long and
    lossless boolean (decoding the pieces gives the text).  A null text has
    null pieces and lossless and n_pieces 0; an empty text has one piece, the
    leading space that every text gets.
    Rows with equal id and text, null ids included, get equal pieces.  Other
    columns are ignored.  `model_file` is read once, on the driver, and sent
    to the tasks.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    schema = f"id {kind}, pieces array<int>, n_pieces long, lossless boolean"
    return texts.mapInArrow(_encoder(model, sharpness), schema).withColumnRenamed("id", id_col)
