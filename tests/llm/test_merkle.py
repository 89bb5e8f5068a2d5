"""The manifest against a tree built level by level in plain Python."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from topicatlas.llm import merkle


def _hash(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([_hash(*last[i : i + 2]) for i in range(0, len(last), 2)])
    return levels


def _siblings(levels, i):
    return "".join("".join(n for k, n in enumerate(level) if k // 2 == (i >> h) // 2 and k != i >> h) for h, level in enumerate(levels[:-1]))


def _plain(rows):
    """Rows of (id, group, digest), as a set of (id, digest, subroot, root, siblings)."""
    first = lambda value: (value is not None, value.encode() if isinstance(value, str) else value or 0)
    groups = sorted({g for _, g, _ in rows}, key=first)
    trees = {g: sorted(((i, d) for i, own, d in rows if own == g), key=lambda r: (first(r[0]), r[1])) for g in groups}
    levels = {g: _levels([d for _, d in tree]) for g, tree in trees.items()}
    upper = _levels([levels[g][-1][0] for g in groups])
    return sorted(
        (str(i), d, levels[g][-1][0], upper[-1][0], _siblings(levels[g], k) + _siblings(upper, n))
        for n, g in enumerate(groups)
        for k, (i, d) in enumerate(trees[g])
    )


@pytest.mark.parametrize("block_levels", [2, 12])
def test_proofs_equal_a_plain_tree(spark, block_levels):
    sizes = {"a": 1, "b": 2, "é": 3, "Z": 4, None: 5, "c": 17, "zz": 70}
    rows = [(i, g, _hash(f"{g}{i}")) for g, n in sizes.items() for i in range(n)]
    rows += [(None, "c", _hash("no id")), (3, "c", _hash("another 3")), (3, "c", _hash("another 3"))]
    df = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, lang string, digest string, text string")
    found = merkle.prove_rows(df, "lang", "doc_id", block_levels=block_levels)
    found = found.withColumn("folded", merkle.fold(F.col("digest"), F.col("path"))).withColumn("proof", merkle.path_digest(F.col("path"))).collect()
    got = sorted((str(r.doc_id), r.digest, r.subroot, r.root, "".join(s.before + s.after for s in r.path)) for r in found)
    assert got == _plain(rows)
    assert all(r.folded == r.root and r.text == "kept" and r.proof == _hash(*(s.before + s.after for s in r.path)) for r in found)


def test_other_digests_lead_elsewhere(spark):
    df = spark.range(9).select("id", F.lit("x").alias("lang"), merkle.row_digest(F.col("id")).alias("digest"))
    forged = merkle.fold(merkle.row_digest(F.col("id") + 1), F.col("path"))
    assert merkle.prove_rows(df, "lang", "id").where(forged == F.col("root")).count() == 0
    assert merkle.prove_rows(df.where("id < 0"), "lang", "id").count() == 0


def test_row_digests_tell_values_apart(spark):
    rows = spark.createDataFrame([("é", None), ("", "-"), (None, None)], "a string, b string")
    got = [r[0] for r in rows.select(merkle.row_digest(F.col("a"), F.col("b"), F.lit(12))).collect()]
    assert got == [_hash("2:é-2:12"), _hash("0:1:-2:12"), _hash("--2:12")]


def test_places_in_the_log():
    for size in range(1, 40):
        height = (size - 1).bit_length()
        log = [node for done in merkle.completed_nodes([str(i) for i in range(size)], height) for node in done]
        for level, nodes in enumerate(_levels([str(i) for i in range(size)])):
            last = np.minimum((np.arange(len(nodes)) + 1) << level, size) - 1
            assert [log[p] for p in merkle.log_place(last, np.int64(level))] == nodes
