"""Page text, licence notices, piece segmentation, source mixes and the pipeline."""

from __future__ import annotations

import itertools
import os
import random
import time
from collections import Counter

import pytest

import corpus_pipeline
from topicatlas.llm import jobs, licences, page_text, pieces, source_mix


def test_lines_shared_by_neighbours_go(spark):
    page = lambda own: f"<html><body><p>Top <b>news</b><p>{own}<p>second &amp; {own}<div>All rights reserved</div></body>"
    rows = [(i, f"http://Site.example/a/{i}?x=1", page(f"story {i}"), "t") for i in range(30)]
    rows += [(100, None, "<p>alone", "t"), (101, "http://other.example/", None, "t"), (102, "http://other.example/x", "", "t")]
    found = page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
    got = {r.page_id: r for r in found.collect()}
    assert len(got) == len(rows) and all(got[i].text == f"story {i}\n\nsecond & story {i}" for i in range(30))
    assert got[100].text == "alone" and got[101].text == got[102].text == "" and got[5].n_chars == len(got[5].text)


def test_article_without_what_surrounds_it():
    page = """<nav>Menu</nav><div class="cookie-notice">We use cookies</div><main><h1>Title</h1><script>var a = "</p>";</script>
        <p>One<br>two\n three&nbsp;four<p class=ad>Buy<p>Caf&eacute; 1 &lt; 2<form>Name <input></form><div id="comments"><p>First!</div></main>
        <aside>More</aside><!-- <p>no --><footer>Imprint"""
    assert page_text.main_text(page_text.lines_of(page), []) == "Title\n\nOne two three four\n\nCafé 1 < 2"


def test_tags_that_never_end():
    text = lambda page: page_text.main_text(page_text.lines_of(page), [])
    assert text("<p>One<p>two <b") == "One\n\ntwo <b"
    assert text("<p>One<!-- two <p>three") == text("<p>One<script>two > three") == text("<p>One<style two") == "One"
    assert text("<p>One<!-- two --> three <!-- four") == "One three"
    start = time.monotonic()
    assert len(text("<p>One" + "<a " * 350_000)) > 1_000_000
    assert time.monotonic() - start < 10


def test_lines_that_repeat_very_often():
    line = page_text.Line
    page = lambda *texts: [line(t, False) for t in texts]
    start = time.monotonic()
    zeros = ["0"] * 20_000
    shared = page_text.shared_lines(page("a", *zeros, "b", *zeros[:9], "c"), page("x", *zeros, "c", "y"))
    assert len(shared) == 20_001 and time.monotonic() - start < 30
    rnd = random.Random(3)
    for n in range(200):
        one, two = (page(*rnd.choices("abcd", k=rnd.randrange(30))) for _ in range(2))
        by_bits = page_text._common_repeats([x.text for x in one], [x.text for x in two])
        rest = iter(two)
        assert all(any(x.text == one[i].text for x in rest) for i in sorted(by_bits))
        assert len(by_bits) == len(page_text.shared_lines(one, two))


def test_names_that_only_mention_another_purpose_hide_nothing():
    text = lambda page: page_text.main_text(page_text.lines_of(page), [])
    story = "<h1>Title</h1><p>First part of the story.<p>Second part of the story."
    want = "Title\n\nFirst part of the story.\n\nSecond part of the story."
    assert text(f'<nav>Menu</nav><article class="post category-search">{story}</article>') == want
    assert text(f'<nav>Menu</nav><div class="content with-sidebar">{story}<div class="sidebar">More</div></div>') == want
    assert text(f'<form action="/"><div class="ad-banner">Buy</div><div>{story}</div><input></form>') == want
    assert text(f'<div class="widget">{story}</div><footer>Imprint</footer>') == want
    comments = "<p>A long comment on the story, longer than the story." * 9
    assert text(f'<article>{story}</article><div id="comments">{comments}</div>') == want


def test_neighbours_decide_on_pages_with_article_markup(spark):
    def page(i):
        if i % 2:  # the story stands beside the teaser of another one
            return f"<div>Top news</div><div>Story {i} begins here.</div><div>It goes on for long, {i}.</div><article>Teaser {i}</article>"
        return f"<div>Top news</div><main><p>Subscribe now!<p>Story {i} begins here.<p>It goes on for long, {i}.<p>We sell cars.</main>"

    rows = [(i, f"http://{'ab'[i % 2]}.example/{i:03}", page(i)) for i in range(40)]
    rows += [(100 + i, f"http://copies.example/{i}", f"<main><p>The same long story on every page.<p>{i}</main>") for i in range(5)]
    found = page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string"))
    got = {r.page_id: r.text for r in found.collect()}
    story = lambda i: f"Story {i} begins here.\n\nIt goes on for long, {i}."
    assert all(got[i] == story(i) + f"\n\nTeaser {i}" * (i % 2) for i in range(40))
    assert all(got[100 + i] == f"The same long story on every page.\n\n{i}" for i in range(5))


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(5)
    lines = lambda n: [page_text.Line(rng.choice("abcd"), False) for _ in range(n)]
    for _ in range(50):
        a, b = lines(7), lines(7)
        is_part = lambda part: all(any(x == y for y in rest) for rest in [iter(b)] for x in part)
        best = max(n for n in range(8) if any(is_part(part) for part in itertools.combinations(a, n)))
        found = page_text.shared_lines(a, b)
        assert len(found) == best and is_part([a[i] for i in sorted(found)])


def test_licence_notices(spark):
    mit = licences.TEMPLATES["MIT"][2]
    text = "Some words of prose.\nReleased under the MIT License.\nLicensed under CC BY-NC 4.0.\nMore prose, licensed to nobody."
    rows = [(1, text), (2, "Intro " + mit.replace("copy, modify", "copy, change") + " and so on"), (3, None), (4, ""), (5, "the license"), (6, mit.replace(" ", "\n"))]
    found = licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.licence) for r in found) == [(1, "CC-BY-NC-4.0"), (1, "MIT"), (2, "MIT"), (6, "MIT")]
    notice = next(r for r in found if (r.doc_id, r.licence) == (1, "MIT"))
    assert text[notice.start : notice.end] == "Released under the MIT License" and notice.dice == 1


def test_licence_notices_in_running_text():
    names = lambda text: [name for name, *_ in licences.find_licences(text)]
    apache = " ".join(licences.TEMPLATES["Apache-2.0"][1:])
    assert names("Released under the MIT License. See the LICENSE file of the project.") == ["MIT"]
    assert set(names(f"See the text. {apache} More of the text.")) == {"Apache-2.0"}
    assert names("Released under the MIT License. Released under the BSD License. Licensed under CC BY 4.0.") == ["MIT", "BSD", "CC-BY-4.0"]
    assert names(f"{licences.TEMPLATES['GPL-3.0'][1]} Licensed under the MIT License.") == ["GPL-3.0", "MIT"]
    assert names("Licensed under the terms of the contract, see the work and the use of the software.") == []
    text = "In the end, released under the MIT License, of the year."
    [(_, dice, start, end)] = licences.find_licences(text)
    assert dice == 1 and text[start:end] == "released under the MIT License"


def test_related_licences_keep_their_names():
    names = lambda text: [name for name, *_ in licences.find_licences(text)]
    gnu = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    )
    for title, name in (("General", "GPL-3.0"), ("Lesser General", "LGPL-3.0"), ("Affero General", "AGPL-3.0")):
        assert names(gnu.format(title)) == [name]
    assert names("Licensed under the ISC License, or licensed under the Eclipse Public License, Version 2.0.") == ["ISC", "EPL-2.0"]
    assert names("Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License.") == ["CC-BY-NC-SA-3.0"]
    assert names("This work is licensed under the GNU General Public License.") == ["GPL"]
    assert names("SPDX-License-Identifier: Apache-2.0") == ["Apache-2.0"]
    for name, texts in licences.TEMPLATES.items():
        assert all(names(text) == [name] for text in texts), name
    for other in ("Licensed under the Foo License", "Released under the terms of the house", "This work is licensed under the Foo License", "License-Identifier: Foo"):
        assert names(other) == []


TEXTS = ["", " ", "a", "Two  words\n\n and ▁ the sign ▁▁", "日本語 😀 naïve", "\x00\t", "x" * 3000, " " * 40, "the cat sat on the mat", None]


def test_pieces_are_lossless_and_repeatable(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS * 2)] + [(3, TEXTS[8], "x"), (None, "no id", "x")], "doc_id long, text string, pieces string")
    first, second = (sorted(pieces.encode_pieces(docs.repartition(n), jobs.piece_model()).collect(), key=str) for n in (1, 5))
    assert first == second and len(first) == docs.count()
    assert all(r.lossless for r in first if r.pieces is not None) and sum(r.pieces is None for r in first) == 2


def test_source_mix_reaches_targets(spark):
    rng = random.Random(6)
    rows = []
    for source, n in (("a", 900), ("b", 40), ("c", 300), (None, 200), ("empty", 2)):
        for _ in range(n):
            rows.append((len(rows), source, None if source == "empty" else " ".join("w" * rng.randrange(1, 60)), 1.5))
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, target double")
    got = source_mix.mix_sources(docs).collect()
    assert sorted(got, key=str) == sorted(source_mix.mix_sources(docs.repartition(3)).collect(), key=str)
    assert len(got) == len(rows) and all(0 <= r.taken <= 3 * r["size"] for r in got)
    sizes, taken, targets = {}, {}, {}
    for r in got:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r.taken
        targets[r.source] = r.target
    weights = dict(zip(["a", "b", "c", "empty", None], [1, 2, 3, 1, 2], strict=True))
    want, full = {}, set()
    while True:  # share again what is above a limit
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        want = {s: 3 * sizes[s] if s in full else left * w / sum(weights[x] for x in weights if x not in full) for s, w in weights.items()}
        above = {s for s in weights if want[s] > 3 * sizes[s]}
        if not above:
            break
        full |= above
    assert targets == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) <= 0.03 * want[s] + 1 for s in want)
    assert source_mix.mix_sources(docs.limit(0)).count() == 0


def test_pipeline_keeps_columns_until_the_last_stage(spark, root_small):
    docs = start = spark.read.parquet(os.path.join(root_small, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root_small)
        assert docs.columns == start.columns
    last = corpus_pipeline.run(spark, root_small)
    assert 0 < last.select("doc_id").distinct().count() <= start.count() and last.where("not lossless").count() == 0


def test_mixed_documents_without_an_id_stay(spark):
    rows = [(i, "a", "some words here", i) for i in range(40)] + [(None, "a", "no id", 40), (None, None, None, 41), (42, "b", None, 42), (43, "b", "", 43)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size long")
    mixed = source_mix.mix_sources(docs)
    got = source_mix.repeat_documents(docs, mixed)
    copies = Counter(r["size"] for r in got.collect())
    want = {r.doc_id: round(r.taken / r.size) for r in mixed.where("doc_id < 40").collect()}
    assert got.columns == docs.columns and copies == Counter({i: n for i, n in want.items() if n} | {40: 1, 41: 1})
