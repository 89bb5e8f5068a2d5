"""Near-duplicate pairs against an exact all-pairs computation."""

from __future__ import annotations

import os
import random

import pytest

from table_folders import data_root
from topicatlas.operators import near_duplicates as nd
from topicatlas.plans import maps


def _shingles(text):
    w = text.lower().split()
    return {" ".join(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else None


def _exact_pairs(rows):
    docs = [(t, _shingles(a)) for t, a in rows if t is not None and a is not None]
    docs = [(t, s) for t, s in docs if s]
    out = {}
    for i in range(len(docs)):
        for j in range(i + 1, len(docs)):
            (ta, sa), (tb, sb) = docs[i], docs[j]
            out[tuple(sorted((ta, tb)))] = len(sa & sb) / len(sa | sb)
    return out


def _check(got, exact):
    must = {p for p, s in exact.items() if s >= 0.9}
    found = {(r.title_a, r.title_b): r.similarity for r in got}
    assert len(must - set(found)) <= 0.05 * max(len(must), 1)
    for p, s in found.items():
        assert p[0] < p[1]
        assert exact[p] >= 0.7
        assert abs(exact[p] - s) < 1e-9


def _made_up_rows():
    # Made-up abstracts: a base text, exact copies, one-word edits, and noise.
    rnd = random.Random(3)
    vocab = [f"w{i}" for i in range(400)]
    base = [" ".join(rnd.choice(vocab) for _ in range(120)) for _ in range(6)]
    rows = []
    for b, text in enumerate(base):
        rows.append((f"b{b}", text))
        rows.append((f"b{b}-copy", "  " + text.upper() + "\n"))
        words = text.split()
        words[60] = "changed"
        rows.append((f"b{b}-edit", " ".join(words)))
    rows += [(f"n{i}", " ".join(rnd.choice(vocab) for _ in range(80))) for i in range(40)]
    rows += [("short", "too few words"), ("empty", ""), ("none", None)]
    return rows


def test_made_up_near_copies(spark):
    rows = _made_up_rows()
    df = spark.createDataFrame(rows, "title string, abstract string")
    got = nd.near_duplicate_pairs(df).collect()
    exact = _exact_pairs(rows)
    _check(got, exact)
    assert len(got) == len({p for p, s in exact.items() if s >= 0.9})


def test_sets_sharing_a_key_stay_apart(spark, monkeypatch):
    from pyspark.sql import functions as F

    # A key of three values makes different sets share keys, as a hash
    # collision would.
    monkeypatch.setattr(nd, "set_key", lambda c: F.pmod(F.xxhash64(c), F.lit(3)))
    rows = _made_up_rows()
    got = nd.near_duplicate_pairs(spark.createDataFrame(rows, "title string, abstract string")).collect()
    exact = _exact_pairs(rows)
    _check(got, exact)
    assert len(got) == len({p for p, s in exact.items() if s >= 0.9})


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_metadata_pairs(spark, folder):
    meta = spark.read.parquet(os.path.join(data_root(), folder, "abstract_meta.parquet"))
    docs = maps.first_metadata(meta).where("title IS NOT NULL").select("title", "abstract")
    got = nd.near_duplicate_pairs(docs).collect()
    _check(got, _exact_pairs([tuple(r) for r in docs.collect()]))


def test_long_words_are_stored_and_shuffled_as_numbers(spark, tmp_path):
    rows = [(f"t{i}", " ".join(f"{i}{j}" * 50 for j in range(30))) for i in range(3)]
    nd.near_duplicate_pairs(spark.createDataFrame(rows, "title string, abstract string"), work_dir=str(tmp_path / "work")).collect()
    for table in ("docs", "keys", "classes"):
        assert spark.read.parquet(str(tmp_path / "work" / table)).schema["shingles"].dataType.simpleString() == "array<bigint>"
