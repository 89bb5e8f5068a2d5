"""Keywords, rising phrases, studies and new texts, on rows made up for each test."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from table_folders import data_root
from topicatlas.operators import components, placement, set_similarity, studies, wording


def _words(text):
    return re.findall(r"[^\W_]{2,}", text.lower())


def test_keywords_equal_the_formula(spark):
    rnd = random.Random(4)
    vocabulary = [f"w{i}" for i in range(30)] + ["É1", "été", "x", "μm"]
    rows = [(t, " ".join(rnd.choices(vocabulary[t * 3 :], k=25)) + ", x!") for t in (0, 1, 2, 5) for _ in range(6)]
    rows += [(7, "same words, SAME words"), (8, "tied pair"), (None, "no topic"), (1, None), (9, "")]
    got = wording.topic_keywords(spark.createDataFrame(rows, "topic_id long, abstract string")).collect()

    counts = {}
    for topic, text in rows:
        if topic is not None and text:
            counts.setdefault(topic, Counter()).update(_words(text))
    everywhere = sum(counts.values(), Counter())
    total, want = sum(everywhere.values()), []
    for topic, own in counts.items():
        n, scored = sum(own.values()), []
        for word, a in own.items():
            b = everywhere[word] - a
            if a * total > n * (a + b):
                e, f = n * (a + b) / total, (total - n) * (a + b) / total
                scored.append((-round(2 * (a * math.log(a / e) + (b * math.log(b / f) if b else 0)), 9), word, a))
        want += [(topic, rank, word, a, -score) for rank, (score, word, a) in enumerate(sorted(scored)[:10], 1)]
    assert sorted((r.topic_id, r.rank, r.word, r.occurrences, round(r.score, 9)) for r in got) == sorted(want)


def test_phrases_of_equal_rise_rank_by_name(spark):
    rnd = random.Random(5)
    # 150 phrases that rise equally, among others that rise or fall.
    rows = [(2023.0, f"p{i:03d} q{i:03d}") for i in range(150)] + [(2023.7, "up here; up, here!"), (2023.0, "up here")]
    rows += [(2019.0, " ".join(rnd.choices(["aa", "bb", "cc"], k=6))) for _ in range(7)] + [(2023.0, "aa bb cc aa")] * 60
    rows += [(float("nan"), "up here"), (None, "up here"), (2020.0, "up here"), (2023.0, None), (2019.0, "")]
    got = wording.emerging_phrases(spark.createDataFrame(rows, "years double, abstract string")).collect()
    held = {2019: Counter(), 2023: Counter()}
    n = Counter()
    for year, text in rows:
        if year and year == year and int(year) in held and text is not None:
            n[int(year)] += 1
            held[int(year)].update({" ".join(p) for p in zip(_words(text), _words(text)[1:])})
    rises = {p: Fraction(held[2023][p], n[2023]) - Fraction(held[2019][p], n[2019]) for p in held[2019] | held[2023]}
    want = sorted((-r, p) for p, r in rises.items() if r > 0)[:100]
    assert [r.phrase for r in sorted(got, key=lambda r: r.rank)] == [p for _, p in want]
    assert [r.rank for r in got] == list(range(1, 101)) and all(abs(r.rise - rises[r.phrase]) < 1e-12 for r in got)


def test_phrases_without_a_past(spark):
    rows = spark.createDataFrame([(2023.0, "new phrase")], "years double, abstract string")
    assert [tuple(r) for r in wording.emerging_phrases(rows).collect()] == [(1, "new phrase", 0.0, 1.0, 1.0)]
    assert wording.emerging_phrases(rows.limit(0)).count() == 0


def test_terms_used_together(spark):
    rnd = random.Random(10)
    texts = [" ".join(rnd.sample(["aa", "bb", "cc", "dd", "ée", "zz"], k=rnd.randint(0, 4))) + " aa; x" * (i % 2) for i in range(60)]
    texts += ["Left right", "left RIGHT left", "one two", None]
    got = wording.linked_terms(spark.createDataFrame([(t,) for t in texts], "abstract string")).collect()
    held = [set(_words(t)) for t in texts if t is not None]
    n, words, want = len(held), sorted(set().union(*held)), []
    for i, a in enumerate(words):
        for b in words[i + 1 :]:
            seen = Counter((a in h, b in h) for h in held)
            both, na, nb = seen[True, True], sum(a in h for h in held), sum(b in h for h in held)
            if both * n > na * nb:
                parts = [(o, (na if x else n - na) * (nb if y else n - nb) / n) for (x, y), o in seen.items()]
                want.append((-round(2 * sum(o * math.log(o / e) for o, e in parts), 6), a, b, both))
    assert [(-round(r.score, 6), r.word_a, r.word_b, r.together) for r in sorted(got, key=lambda r: r.rank)] == sorted(want)
    assert ("left", "right") in {(r.word_a, r.word_b) for r in got}


def _versions():
    """Made-up studies: chains of versions, copies, a shared opening, and texts of their own."""
    rnd = random.Random(6)
    text = lambda k: [f"v{rnd.randrange(500)}" for _ in range(k)]
    opening, rows = text(30), []
    for _ in range(12):
        words = text(90)
        for _ in range(8):
            rows.append(" ".join(words))
            words = words[:]
            words[rnd.randrange(len(words))] = "changed"
            del words[rnd.randrange(len(words))]
    rows += [" ".join(opening + text(12)) for _ in range(30)]
    rows += [rows[0].upper().replace(" ", "\n ")] * 25 + ["a b c d e", "A b c  d e ", "a b c d", "a b c d", "", None, None]
    rnd.shuffle(rows)
    return [(3 * i, t, 2015 + i % 9 if i % 5 else None) for i, t in enumerate(rows)]


def _families(rows):
    split = lambda t: (t or "").lower().split()
    sets = {i: {tuple(split(t)[k : k + 5]) for k in range(len(split(t)) - 4)} for i, t, _ in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_studies_equal_comparing_all_pairs(spark):
    rows = _versions()
    got = studies.study_families(spark.createDataFrame(rows, "sub_id long, abstract string, year long")).collect()
    group = _families(rows)
    assert {r.sub_id: r.study_id for r in got} == group and len(got) == len(rows)
    years = {i: y for i, _, y in rows}
    for r in got:
        members = [i for i in group if group[i] == r.study_id]
        assert r.versions == len(members)
        assert r.first_year == min((years[i] for i in members if years[i]), default=None)
    chain = max(Counter(group.values()).values())
    assert chain > 25 and len(set(group.values())) > 30


def test_a_large_study_costs_few_comparisons(spark):
    # Made-up: 400 versions of one abstract, each with a word of its own.
    words = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join([*words[: i % 100], f"own{i}", *words[i % 100 :]])) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, text string")
    sets = set_similarity.shingle_sets(df, "id", "text")
    held = set_similarity.rare_shingles(sets, 80).groupBy("id").count().agg(F.max("count")).first()[0]
    assert held <= 21
    groups = set_similarity.similar_groups(df, "id", "text", 80)
    assert {tuple(r) for r in groups.collect()} == {(i, 0) for i in range(400)}


def test_connected_groups(spark):
    rnd = random.Random(7)
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 560)] + [(7, 7), (None, 3), (9, 8), (8, 9)]
    links += [(a, b) for a, b in ((rnd.randrange(1000, 1080), rnd.randrange(1000, 1080)) for _ in range(60)) if a != b]
    rnd.shuffle(links)
    least = {i: i for pair in links if None not in pair and pair[0] != pair[1] for i in pair}
    for _ in least:
        for a, b in links:
            if a in least and b in least:
                least[a] = least[b] = min(least[a], least[b])
    got = components.connected_groups(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.group_id for r in got} == least and len(got) == len(least)
    assert components.connected_groups(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_hidden_topics_come_back(spark, folder):
    rows = spark.read.parquet(os.path.join(data_root(), folder, "submissions.parquet"))
    # Other numbers and another order than delivered.
    rows = rows.withColumn("sub_id", 10**6 - F.col("sub_id")).orderBy(F.xxhash64("sub_id"))
    hidden = F.col("topic_id").isNotNull() & F.col("abstract").isNotNull() & (F.xxhash64("sub_id", F.lit(1)) % 10 == 0)
    asked = rows.withColumns({c: F.when(~hidden, F.col(c)) for c in ("topic_id", "x", "y")})
    found = {r.sub_id: r for r in placement.place_texts(asked).collect()}
    known = rows.where(hidden).collect()
    assert len(found) == asked.where("topic_id is null").count() and len(known) > 40
    assert sum(found[r.sub_id].topic_id == r.topic_id for r in known) >= 0.95 * len(known)
    ranges = {r.topic_id: r for r in asked.groupBy("topic_id").agg(*(f(c).alias(f"{n}{c}") for c in "xy" for n, f in (("a", F.min), ("b", F.max)))).collect()}
    for r in found.values():
        if r.topic_id is not None:
            box = ranges[r.topic_id]
            assert box.ax <= r.x <= box.bx and box.ay <= r.y <= box.by


def test_texts_without_known_words(spark):
    schema = "sub_id long, abstract string, topic_id long, x double, y double"
    placed = [(1, "alpha beta", 5, 1.0, 2.0), (2, "alpha gamma", 5, 3.0, None), (3, "delta", 4, None, float("nan"))]
    new = [(4, "unheard", None, None, None), (5, "  ", None, None, None), (6, None, None, None, None), (7, "Delta!", None, None, None)]
    got = {r.sub_id: tuple(r)[1:] for r in placement.place_texts(spark.createDataFrame(placed + new, schema)).collect()}
    assert got == {4: (5, 2.0, 2.0), 5: (None,) * 3, 6: (None,) * 3, 7: (4, None, None)}
    got = placement.place_texts(spark.createDataFrame(new, schema)).collect()
    assert [r.topic_id for r in got] == [None] * 4


def test_growth_in_studies(spark):
    # Made-up studies: 1 and 2 are placed, 3 to 5 new; 2 has a placed later version.
    schema = "sub_id long, abstract string, topic_id long, year long"
    rows = [(1, "heart valve", 7, 2019), (2, "x", None, 2023), (3, "heart pump", None, 2023), (4, None, None, 2023), (5, "lung", None, 2020), (6, "lung air", 8, 2019)]
    families = [(1, 1, 1, 2019), (2, 2, 2, 2019), (6, 2, 2, 2019), (3, 3, 1, 2023), (4, 4, 1, 2023), (5, 5, 1, 2020)]
    families = spark.createDataFrame(families, "sub_id long, study_id long, versions long, first_year long")
    got = {r.topic_id: tuple(r)[1:] for r in studies.study_growth(spark.createDataFrame(rows, schema), families).collect()}
    assert got == {7: (1, 0, 1, 1, 0), 8: (1, 0, 1, 0, -1), None: (0, 0, 0, 1, 1)}


def test_texts_are_split_into_words_once_for_their_set_and_once_to_leave_out_short_ones(spark):
    texts = spark.createDataFrame([(1, "one two three four five six")], "id long, text string")
    sets = set_similarity.shingle_sets(texts.repartition(2), "id", "text").withColumn("copy", F.xxhash64("shingles"))
    assert sets._jdf.queryExecution().optimizedPlan().toString().count("split(") <= 4  # each names its text twice at most
    assert [(r.id, r.size) for r in sets.collect()] == [(1, 2)]
