"""Proximity graphs over the unit vectors of one shard.

Searches run in lockstep over many queries, so that each step is a few array
operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

EXPANDED = 4  # nodes of each beam expanded per step


def usable(vector: Column) -> Column:
    """Whether a vector is neither null, empty nor zero and holds only finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class Graph:
    """Each node links to up to `degree` near nodes in diverse directions.

    A near node is left out if a chosen one is nearer to it, by the factor
    `relax`, than the node itself: 1 keeps the fewest edges, more keeps longer
    ones too.  Nodes join in growing batches, each linked to what a search of
    the graph so far finds.  `vectors` are unit vectors in random order.
    """

    def __init__(self, vectors: np.ndarray, degree: int = 24, relax: float = 1.2, width: int = 48):
        self.vectors, self.degree, self.relax = vectors, degree, relax
        self.links = np.full((len(vectors), degree), -1, np.int32)
        self.size = min(len(vectors), 2 * degree)
        first = np.arange(self.size)
        self.start = int(np.argmax(vectors[: self.size] @ vectors.mean(axis=0))) if self.size else 0
        self.links[: self.size] = self._choose(first, np.tile(first, (self.size, 1)))
        while self.size < len(vectors):
            batch = np.arange(self.size, min(len(vectors), 2 * self.size, self.size + 1024))
            found, _ = self.search(vectors[batch], width)
            chosen = self._choose(batch, found)
            self.links[batch] = chosen
            self._link_back(batch, chosen)
            self.size = int(batch[-1]) + 1

    def _choose(self, nodes: np.ndarray, near: np.ndarray) -> np.ndarray:
        """The diverse ones among each node's candidates; -1 fills up."""
        vectors = self.vectors[near]
        own = np.einsum("bcd,bd->bc", vectors, self.vectors[nodes])
        between = vectors @ vectors.transpose(0, 2, 1)
        left = np.where((near < 0) | (near == nodes[:, None]), -np.inf, own)
        chosen, rows = np.full((len(nodes), self.degree), -1, np.int32), np.arange(len(nodes))
        for k in range(self.degree):
            best = left.argmax(axis=1)
            open_ = left[rows, best] > -np.inf
            if not open_.any():
                break
            chosen[open_, k] = near[rows, best][open_]
            covered = self.relax * (1 - between[rows, best]) <= 1 - own
            left[covered | (near == near[rows, best][:, None])] = -np.inf
        return chosen

    def _link_back(self, nodes: np.ndarray, chosen: np.ndarray) -> None:
        sources, targets = np.repeat(nodes, self.degree), chosen.ravel()
        sources, targets = sources[targets >= 0], targets[targets >= 0]
        nearness = np.einsum("ed,ed->e", self.vectors[sources], self.vectors[targets])
        order = np.lexsort((-nearness, targets))
        sources, targets = sources[order], targets[order]
        names, first, counts = np.unique(targets, return_index=True, return_counts=True)
        place = np.arange(len(targets)) - np.repeat(first, counts)
        near = np.full((len(names), 3 * self.degree), -1, np.int32)
        near[:, : self.degree] = self.links[names]
        kept = place < 2 * self.degree
        near[np.repeat(np.arange(len(names)), counts)[kept], self.degree + place[kept]] = sources[kept]
        for i in range(0, len(names), 512):
            self.links[names[i : i + 512]] = self._choose(names[i : i + 512], near[i : i + 512])

    def reach_all(self, width: int) -> None:
        """Link nodes that a search for their own vector misses from the nearest node it finds."""
        for _ in range(4):
            lost = 0
            for start in range(0, self.size, 512):
                nodes = np.arange(start, min(start + 512, self.size))
                found, _ = self.search(self.vectors[nodes], width)
                for i in np.flatnonzero((found != nodes[:, None]).all(axis=1)):
                    self.links[found[i, lost % 4], -1 - lost % 5] = nodes[i]
                    lost += 1
            if not lost:
                break

    def search(self, queries: np.ndarray, width: int, starts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Beam search: each query's `width` nearest nodes found and their inner products, nearest first; -1 fills up.

        `starts` has up to `width` different nodes for each query, nearest first.
        """
        rows = np.arange(len(queries))
        ids, near = np.full((len(queries), width), -1, np.int32), np.full((len(queries), width), -np.inf, np.float32)
        starts = np.full((len(queries), 1), self.start) if starts is None else starts
        first = np.where(starts < 0, -np.inf, np.einsum("bsd,bd->bs", self.vectors[starts], queries))
        ids[:, : starts.shape[1]], near[:, : starts.shape[1]] = starts, first
        done = np.zeros(ids.shape, bool)
        seen = np.zeros((len(queries), self.size + 1), bool)  # the last place takes the -1s
        seen[rows[:, None], starts] = True
        seen[:, -1] = True
        while len(rows):
            waiting = ~done[rows] & (ids[rows] >= 0)
            rank = np.cumsum(waiting, axis=1)
            rows, waiting = rows[rank[:, -1] > 0], (waiting & (rank <= EXPANDED))[rank[:, -1] > 0]
            if not len(rows):
                break
            order = np.argsort(~waiting, axis=1, kind="stable")[:, :EXPANDED]
            picked = np.take_along_axis(waiting, order, axis=1)
            done[rows] |= waiting
            next_ids = np.where(picked[:, :, None], self.links[np.take_along_axis(ids[rows], order, axis=1)], -1).reshape(len(rows), -1)
            next_ids = np.sort(next_ids, axis=1)
            new = ~seen[rows[:, None], next_ids]
            new[:, 1:] &= next_ids[:, 1:] != next_ids[:, :-1]
            seen[rows[:, None], next_ids] = True
            at, column = np.nonzero(new)
            values = np.full(next_ids.shape, -np.inf, np.float32)
            values[at, column] = np.einsum("ed,ed->e", self.vectors[next_ids[at, column]], queries[rows[at]])
            both = np.concatenate([near[rows], values], axis=1)
            best = np.argsort(-both, axis=1, kind="stable")[:, :width]
            near[rows] = np.take_along_axis(both, best, axis=1)
            ids[rows] = np.where(near[rows] > -np.inf, np.take_along_axis(np.concatenate([ids[rows], next_ids], axis=1), best, axis=1), -1)
            done[rows] = np.take_along_axis(np.concatenate([done[rows], np.zeros(next_ids.shape, bool)], axis=1), best, axis=1)
        return ids, near


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Stretches of successive rows with equal keys, within each batch."""
    for batch in batches:
        values = list(zip(*(batch.column(k).to_pylist() for k in keys), strict=True))
        start = 0
        for i in range(1, len(values) + 1):
            if i == len(values) or values[i] != values[start]:
                yield values[start], batch.slice(start, i - start)
                start = i


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
