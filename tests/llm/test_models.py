"""Quality, toxicity and language models on texts made up for the tests."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from topicatlas.llm import importance_sampling, katz, severity
from topicatlas.llm.ranking import kth_largest


def corpus(spark, n=600):
    """Plain texts, every fourth shouting, every fifth with made-up insults; a third carry no label."""
    rng = random.Random(1)
    docs, labels = [], []
    for i in range(n):
        words = ["".join(rng.choices("aeioulnrst", k=rng.choice([2, 3, 6]))) for _ in range(rng.choice([40, 90, 200]))]
        loud, rude = i % 4 == 0, i % 5 == 0
        if rude:
            for _ in range(rng.choice([1, 3, 6])):
                words[rng.randrange(len(words))] = rng.choice(["grumblewort", "snotfink"])
        docs.append((i, " ".join(w.upper() + "!!" if loud else w for w in words), "x"))
        labels.append((i, int(not loud), int(rude)))
    docs += [(n, None, "x"), (n + 1, "", "x"), (None, "a text without an id", "x")]
    labels = [r for r in labels if r[0] % 3] + [(1, None, None), (None, 1, 1)]
    return (
        spark.createDataFrame(docs, "doc_id long, text string, kept string"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
    )


def test_quality_keeps_good_unrated_texts(spark):
    docs, labels = corpus(spark)
    got = {r.doc_id: r.kept for r in importance_sampling.select_by_quality(docs, labels).collect()}
    assert len(got) == docs.count()
    unrated = range(0, 600, 3)
    assert sum(got[i] == (i % 4 != 0) for i in unrated) >= 0.98 * len(unrated)
    exact = importance_sampling.select_by_quality(docs, labels, keep=100)
    assert exact.where("kept").count() == 100
    assert importance_sampling.select_by_quality(docs, labels.limit(0)).where("not kept").count() == 0
    assert importance_sampling.select_by_quality(docs.limit(0), labels).count() == 0


def test_toxicity_of_unrated_texts(spark):
    docs, labels = corpus(spark)
    model = severity.fit_severity(docs, labels)
    assert list(model.thresholds) == sorted(model.thresholds)
    got = {r.doc_id: r for r in severity.score_severity(docs, model).collect()}
    assert len(got) == docs.count() and all(0 <= r.severity <= 3 for r in got.values())
    unrated = range(0, 600, 3)
    assert sum(got[i].toxic == (i % 5 == 0) for i in unrated) >= 0.98 * len(unrated)
    assert not got[600].toxic and not got[601].toxic
    assert severity.fit_severity(docs, labels.where("toxic = 0")) is None
    assert severity.score_severity(docs, None).where("toxic").count() == 0


def test_kth_largest(spark):
    rng = random.Random(2)
    values = [rng.gauss(0, 1e6) for _ in range(5000)] + [7.0] * 300 + [-1e12, 1e12]
    df = spark.createDataFrame([(v,) for v in [*values, None, float("nan")]], "v double")
    for k in (1, 2, 2500, 2700, len(values)):
        assert kth_largest(df, "v", k) == sorted(values, reverse=True)[k - 1]
    assert kth_largest(df, "v", 0) is None and kth_largest(df, "v", len(values) + 1) is None


def test_language_model_matches_its_definition(spark):
    rng = random.Random(3)
    texts = {i: " ".join(rng.choices("the a of cat dog sat ran on mat hat".split(), [9, 7, 6, 3, 3, 2, 2, 4, 1, 1], k=rng.randrange(12))) for i in range(300)}
    texts |= {300: None, 301: "Zebra \x0b the"}
    rows = {r.doc_id: r for r in katz.score_texts(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    tokens = {i: [*(t or "").lower().split(), None] for i, t in texts.items()}
    held = {i for i in texts if zlib.crc32(str(i).encode()) % 7 == 2}
    pairs = Counter(p for i in texts if i not in held for p in zip(["<", *tokens[i]], tokens[i], strict=False))
    single = Counter()
    for (_, w), c in pairs.items():
        single[w] += c
    total, contexts = single.total(), defaultdict(dict)

    def lowered(counts):
        factors = [1.0, *katz.discounts(Counter(counts.values()))]
        return {k: c * (factors[c] if c < len(factors) else 1.0) for k, c in counts.items()}

    p = {w: c / (total + katz.SPARE) for w, c in lowered(single).items()}
    unknown = 1 - sum(p.values())
    for (h, w), c in lowered(pairs).items():
        contexts[h][w] = c / (sum(n for (x, _), n in pairs.items() if x == h) + katz.SPARE)

    def chance(h, w):
        seen = contexts.get(h, {})
        if w in seen:
            return seen[w]
        alpha = (1 - sum(seen.values())) / (1 - sum(p[x] for x in seen)) if seen else 1.0
        return alpha * p.get(w, unknown)

    for h in ["<", "cat", "the", "zebra"]:
        assert sum(chance(h, w) for w in [*p, "never seen"]) == pytest.approx(1)
    assert len(rows) == len(texts)
    for i, r in rows.items():
        assert r.score == pytest.approx(sum(math.log10(chance(h, w)) for h, w in zip(["<", *tokens[i]], tokens[i], strict=False)))
        assert r.base_score == pytest.approx(sum(math.log10((single[w] + 1) / (total + len(single) + 1)) for w in tokens[i]))
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i in held, len(tokens[i]), sum(w in single for w in tokens[i]), total)


def test_language_model_without_training_texts(spark):
    one = spark.createDataFrame([(next(i for i in range(99) if zlib.crc32(str(i).encode()) % 7 == 2), "a b")], "doc_id long, text string")
    assert katz.score_texts(one).select(F.round("score", 9)).first()[0] == 0
    assert katz.score_texts(one.limit(0)).count() == 0


def test_one_chunk_is_unpacked_at_a_time(monkeypatch):
    alive = []

    class Counted(katz._Chunk):
        def __init__(self, row):
            assert not alive
            super().__init__(row)
            alive.append(1)

        def __del__(self):
            alive.clear()

    monkeypatch.setattr(katz, "_Chunk", Counted)
    texts = pa.RecordBatch.from_pydict({"id": [1, 2, 3], "held_out": [False] * 3, "text": ["a b", "b c", "c"]})
    monkeypatch.setattr(katz, "CHUNK_TOKENS", 1)
    chunks = [row for part in katz._chunks(iter([texts])) for row in part.to_pylist()]
    batch = pa.RecordBatch.from_pylist([row | {"chunk": i} for i, row in enumerate(chunks)])
    assert len(list(katz._requests(1)(iter([batch])))) == 6
