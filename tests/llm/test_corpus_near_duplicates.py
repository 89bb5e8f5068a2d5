"""Near-duplicate documents and vectors against comparing every pair."""

from __future__ import annotations

import random

import numpy as np
import pytest

from topicatlas.llm import near_documents, near_vectors, vector_search
from topicatlas.llm.components import connected_components


def groups(ids, linked):
    """Least id reachable from each id over the linked pairs."""
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def shingles(text):
    words = text.encode().lower().split() if text else []
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def texts():
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    passage = " ".join(word() for _ in range(60))
    out = []
    for _ in range(12):  # chains of versions, each a small change to the last
        words = [word() for _ in range(rng.choice([30, 80, 300]))]
        for _ in range(rng.choice([1, 4, 9])):
            out.append(" ".join(words))
            words = list(words)
            words[rng.randrange(len(words))] = word()
    base = [word() for _ in range(100)]
    for _ in range(60):  # one group around the threshold
        edited = list(base)
        for _ in range(rng.randrange(9)):
            edited[rng.randrange(100)] = word()
        out.append(" ".join(edited))
    out += [passage + " " + " ".join(word() for _ in range(50)) for _ in range(20)]
    out += [None, "", " \n\t", "One two", "one  TWO", "one two three", out[0].upper(), out[0].replace(" ", "\n"), "x " * 3000]
    return out


def test_document_groups_match_all_pairs(spark):
    rows = [(7 * i + 3, t, "noise", i) for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string, n long")
    got = {r.doc_id: r for r in near_documents.near_duplicates(docs).collect()}
    sets = {r[0]: shingles(r[1]) for r in rows}
    linked = [
        (a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    want = groups(sets, linked)
    assert len(got) == len(rows) and len(set(want.values())) < len(rows) - 60
    assert {i: r.component_id for i, r in got.items()} == want
    assert all(r.n_shingles == len(sets[i]) and r.kept == (want[i] == i) for i, r in got.items())


def test_documents_without_id_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f")], "doc_id long, text string")
    got = sorted(near_documents.near_duplicates(docs).collect(), key=str)
    assert [(r.doc_id, r.component_id, r.kept) for r in got] == [(1, 1, True), (1, 1, True), (None, None, True)]
    assert near_documents.near_duplicates(docs.limit(0)).count() == 0


def test_min_and_max_agree_as_often_as_sets_are_similar():
    values = np.random.default_rng(1).integers(0, 2**63, 1200, dtype=np.uint64)
    (low, high), (low2, high2) = near_documents.min_max(values[:1000]), near_documents.min_max(values[200:])
    assert np.mean([low == low2, high == high2]) == pytest.approx(800 / 1200, abs=0.09)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (5, 5), (None, 3)], "a long, b long")
    found = {r.id: r.component_id for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def vectors():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 16))
    rows = [(i, (centres[i % 30] + rng.normal(size=16) * 0.25).tolist(), i % 3) for i in range(700)]
    rows += [(1000 + i, rows[5][1], rows[5][2]) for i in range(30)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16]
    return rows + [(2000 + i, v, 0) for i, v in enumerate(odd)] + [(3000, rows[0][1], None), (3001, [1.0, 2.0], 0)]


SCHEMA = "vec_id long, embedding array<float>, label int"


def test_vector_links_match_all_pairs(spark):
    table = spark.createDataFrame(vectors(), SCHEMA)
    rows = [r for r in table.collect() if r.vec_id < 2000]
    x = np.array([r.embedding for r in rows], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    labels, ids = np.array([r.label for r in rows]), [r.vec_id for r in rows]
    near = (x @ x.T >= 0.93) & (labels[:, None] == labels) & ~np.eye(len(x), dtype=bool)
    want = groups(ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(near), strict=True) if a < b])
    got = {r.vec_id: r for r in near_vectors.link_vectors(table).collect()}
    assert len(got) == table.count()
    links = near.sum(axis=1)  # the search is approximate: it may miss a link, never invent one
    assert all(got[i].n_links <= n for i, n in zip(ids, links, strict=True))
    assert sum(got[i].n_links for i in ids) >= 0.999 * links.sum()
    assert {i: got[i].component_id for i in ids} == want
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in got if i >= 2000)
    assert near_vectors.link_vectors(table.limit(0)).count() == 0


def test_nearest_vectors_match_all_pairs(spark):
    table = spark.createDataFrame(vectors(), SCHEMA)
    rows = [r for r in table.collect() if r.vec_id < 2000]
    x, ids = np.array([r.embedding for r in rows], float), np.array([r.vec_id for r in rows])
    x, ids = np.vstack([x, np.array([vectors()[0][1]], np.float32).astype(float)]), np.append(ids, 3000)
    found = vector_search.nearest_vectors(table, table.where("vec_id % 20 = 0"), 20).collect()
    hits = total = 0
    for query in (i for i in ids if i % 20 == 0):
        scores = (x * x[ids == query][0]).sum(axis=1)
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:20]
        mine = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, 21))
        assert [(-r.score, r.vec_id) for r in mine] == sorted((-r.score, r.vec_id) for r in mine)
        hits += len({r.vec_id for r in mine} & {int(ids[i]) for i in best})
        total += 20
    assert hits / total > 0.97


def test_long_vectors_do_not_hide_short_ones(spark):
    x = np.random.default_rng(4).normal(size=(1500, 16)).astype(np.float32)
    x[7] *= 10_000
    x[10:40] *= 100
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], SCHEMA)
    found = vector_search.nearest_vectors(table, table.where("vec_id % 20 = 0"), 40).collect()
    scores = x.astype(float) @ x.T.astype(float)
    np.fill_diagonal(scores, -np.inf)
    hits = sum(r.vec_id in np.argsort(-scores[r.query_id])[:40] for r in found)
    assert len(found) == 75 * 40 and hits / len(found) > 0.97
