"""Zoom levels of points, related texts and merged topics, against plain Python on rows made up for each test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from topicatlas.operators import point_levels, related_texts, topic_merging


def _words(text):
    return re.findall(r"[^\W_]{2,}", (text or "").lower())


def _levels_one_by_one(points):
    """Each point's level by deciding one after another; coordinates in ten-thousandths."""
    drawn = {}
    for level, spacing in enumerate(point_levels.SPACINGS):
        for order, x, y in sorted(points):
            if order not in drawn and all((x - a) ** 2 + (y - b) ** 2 >= spacing**2 for a, b, _ in drawn.values()):
                drawn[order] = x, y, level
    return {order: drawn[order][2] if order in drawn else len(point_levels.SPACINGS) for order, _, _ in points}


def _crowds():
    """Dense and wide clusters, points exactly one spacing apart, and many at one place."""
    rnd = random.Random(3)
    points = [(rnd.gauss(0, s), rnd.gauss(m, s)) for s, m in ((0.3, 0), (4, 20), (30, 0)) for _ in range(150)]
    points += [(5.0 * i, -100.0) for i in range(12)] + [(0.3125 * i, -150.0) for i in range(40)] + [(7.0, 7.0)] * 50
    rnd.shuffle(points)
    return points


def _line():
    """Points in the order in which they lie."""
    return [(i * 0.8, 0.0) for i in range(40)]


@pytest.mark.parametrize("place", [_crowds, _line])
def test_levels_equal_drawing_one_by_one(spark, place):
    units = [(i * 3, round(x * 10000), round(y * 10000)) for i, (x, y) in enumerate(place())]
    rows = [(order, x / 10000, y / 10000) for order, x, y in units]
    odd = [(10**6, math.nan, 1.0), (10**6 + 1, None, 1.0), (10**6 + 2, math.inf, 1.0)]
    got = point_levels.first_levels(spark.createDataFrame(rows + odd, "point_ord long, x double, y double")).collect()
    assert {r.point_ord: r.first_level for r in got} == _levels_one_by_one(units)
    assert len(got) == len(rows)


def test_levels_without_points_and_far_away(spark):
    far = [(1, 1e300, -1e300), (2, 1e300, -1e300), (3, 0.0, 0.0)]
    rows = spark.createDataFrame(far, "point_ord long, x double, y double")
    assert {r.point_ord: r.first_level for r in point_levels.first_levels(rows).collect()} == {1: 0, 2: 5, 3: 0}
    assert point_levels.first_levels(rows.limit(0)).count() == 0


def test_levels_broadcast_nothing(spark, capsys):
    rows = spark.createDataFrame([(i, i * 1.0, 0.0) for i in range(20)], "point_ord long, x double, y double")
    point_levels.first_levels(rows).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def _related(rows, k=5):
    """All similarities of new and placed rows, best first."""
    texts = {i: Counter(_words(text)) for i, _, text in rows if text is not None}
    held = Counter(w for words in texts.values() for w in words)
    weights = {i: {w: n * math.log(len(texts) / held[w]) for w, n in words.items()} for i, words in texts.items()}
    norm = {i: math.sqrt(sum(v * v for v in words.values())) for i, words in weights.items()}
    placed, out = {i for i, topic, _ in rows if topic is not None and norm.get(i)}, []
    for i, topic, _ in rows:
        if topic is None and norm.get(i):
            dot = lambda j: sum(v * weights[j].get(w, 0) for w, v in weights[i].items())
            found = sorted((-round(dot(j) / norm[i] / norm[j], 9), j) for j in placed)
            out += [(i, j, rank, -s) for rank, (s, j) in enumerate(found[:k], 1) if s < 0]
    return out


@pytest.mark.parametrize("block", [7, None])
def test_related_texts_equal_comparing_all(spark, monkeypatch, block):
    if block:  # many blocks on both sides
        monkeypatch.setattr(related_texts, "NEW_BLOCK", 3 * block)
        monkeypatch.setattr(related_texts, "PLACED_BLOCK", block)
    rnd = random.Random(8)
    vocabulary = [f"w{i}" for i in range(400)]
    chance = [1 / (i + 1) for i in range(400)]  # some words are in nearly every text
    rows = [(i, rnd.choice([None, 1, 2]), "The " + ", ".join(rnd.choices(vocabulary, chance, k=rnd.randint(1, 60)))) for i in range(300)]
    rows += [(400 + i, i % 2 or None, "the SAME words, same words!") for i in range(16)]  # ties and repeated texts
    rows += [(500, None, None), (501, 3, None), (502, None, ""), (503, None, "the"), (504, None, "alone here"), (505, None, "the w399")]
    got = related_texts.related_texts(spark.createDataFrame(rows, "sub_id long, topic_id long, abstract string")).collect()
    want = {(i, rank): (j, s) for i, j, rank, s in _related(rows)}
    assert {(r.sub_id, r.rank) for r in got} == set(want)
    for r in got:
        assert r.neighbor_id == want[r.sub_id, r.rank][0] and r.similarity == pytest.approx(want[r.sub_id, r.rank][1], abs=2e-9)


def _merged(rows, keep):
    """Merge the cheapest pair over and over, computing each cost anew."""
    topics = {t: Counter() for t, _ in rows if t not in (None, -1)}
    for t, text in rows:
        if t in topics:
            topics[t].update(_words(text))
    entropy = lambda c: (lambda n: (n * math.log(n) if n else 0) - sum(v * math.log(v) for v in c.values()))(sum(c.values()))
    into = {t: t for t in topics}
    while len(topics) > keep:
        cost = lambda a, b: round(entropy(topics[a] + topics[b]) - entropy(topics[a]) - entropy(topics[b]), 3)
        _, a, b = min((cost(a, b), a, b) for a in topics for b in topics if a < b)
        topics[a] += topics.pop(b)
        into = {t: a if m == b else m for t, m in into.items()}
    size = Counter(into[t] for t, _ in rows if t in into)
    return {(t, m, size[m]) for t, m in into.items()}


@pytest.mark.parametrize("keep", [1, 6, 40])
def test_merged_topics_equal_one_merge_at_a_time(spark, keep):
    rnd = random.Random(9)
    rows = [(t, " ".join(f"w{rnd.randint(t // 3 * 5, t // 3 * 5 + 12)}" for _ in range(rnd.randint(2, 40)))) for t in range(20) for _ in range(2)]
    rows += [(30, None), (31, ""), (31, None), (32, "Equal, words"), (33, "equal WORDS"), (-1, "w1 w2"), (None, "w1")]
    got = topic_merging.merge_topics(spark.createDataFrame(rows, "topic_id long, abstract string"), keep).collect()
    assert {tuple(r) for r in got} == _merged(rows, keep) and len(got) == 24
