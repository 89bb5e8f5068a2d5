"""Packing: tokens as the tokenizers library gives them, whole documents, few sequences."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from topicatlas.llm import packing


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def _texts():
    # Made-up texts with odd white space, signs, scripts and lengths.
    rnd = random.Random(1)
    parts = [" ", "  ", "\n", "\t", " ", "'s", "S", "a", "É", "1", "٣", "漢", "!", "🎉", "<|endoftext|>", "word", "\x85"]
    texts = ["".join(rnd.choices(parts, k=rnd.randrange(40))) for _ in range(300)]
    return [*texts, "", None, "same", "same", "a" * 200_000, "many words " * 5_000, *(" x" * n for n in range(62, 67))]


def test_pieces_join_to_every_documents_tokens(spark, vocabulary):
    texts, size = _texts(), 64
    rows = [(i if i % 7 else None, t, "extra") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string")
    tokens = packing.tokenize(docs, vocabulary, sequence_tokens=size).withColumn("row", F.monotonically_increasing_id())
    packed = packing.pack(tokens, size)
    found = packed.orderBy("row").collect()

    tokenizer = tokenizers.Tokenizer.from_file(vocabulary)
    want = Counter((doc, tuple([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])) for doc, text, _ in rows)
    got, ids = Counter(), []
    for i, row in enumerate(found):
        assert row.start == len(ids) and row.length * 4 == len(row.ids) and (row.piece == 0 or row.length == size)
        ids += np.frombuffer(row.ids, "<u4").tolist()
        if i + 1 == len(found) or found[i + 1].piece == 0:
            got[row.doc_id, tuple(ids)] += 1
            ids = []
    assert got == want
    assert all(r.piece == 0 for r in found if r.length < size)

    sequences = {r.sequence_id: r for r in packing.join_sequences(packed).collect()}
    for row in found:
        whole = sequences[row.sequence_id].ids
        assert len(whole) <= 4 * size and whole[4 * row.offset : 4 * (row.offset + row.length)] == row.ids
    assert sum(len(s.ids) for s in sequences.values()) == 4 * sum(r.length for r in found)


def test_no_documents(spark, vocabulary):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(packing.tokenize(docs, vocabulary)).count() == 0


def _fewest_by_trying_all(lengths, size):
    best, rooms = len(lengths), []

    def place(i):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for k in {r: k for k, r in enumerate(rooms)}.values():
            if rooms[k] >= lengths[i]:
                rooms[k] -= lengths[i]
                place(i + 1)
                rooms[k] += lengths[i]
        rooms.append(size - lengths[i])
        place(i + 1)
        rooms.pop()

    lengths = sorted(lengths, reverse=True)
    place(0)
    return best


def test_plans_hold_everything_in_about_the_fewest_sequences():
    rnd, over = random.Random(2), 0
    for _ in range(150):
        lengths = [rnd.randint(1, 30) for _ in range(rnd.randint(1, 10))]
        plan = packing.plan_sequences(Counter(lengths), 40)
        assert all(sum(held) <= 40 and many > 0 for held, many in plan)
        assert Counter(n for held, many in plan for n in held * many) == Counter(lengths)
        best = _fewest_by_trying_all(lengths, 40)
        used = sum(many for _, many in plan)
        assert packing.fewest_sequences(Counter(lengths), 40) <= best <= used <= best + 1
        over += used > best
    assert over <= 5


def test_exchanges_empty_sequences_that_best_fit_leaves():
    counts = Counter({6: 2000, 5: 2000, 4: 2000, 3: 2000, 2: 2000})
    first = [((6, 3), 2000), ((5, 4), 2000), ((2, 2, 2, 2), 500)]
    after = packing.exchange(first, 10, packing.fewest_sequences(counts, 10))
    assert 4000 <= sum(many for _, many in after) <= 4080  # of 4,500 before
    assert Counter(n for held, many in after for n in held * many) == counts
