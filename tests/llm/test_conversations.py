"""Conversation repair against trying every edit, and on made-up turns."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import re

from topicatlas.llm import conversations

LEGAL = re.compile(r"(s?(ua)+)?\Z")


def _cheapest(roles, faults):
    """Cost, audit and roles of the first repair in the order of cost and audit."""
    queue = [(0, "", 0, "")]
    while True:
        cost, audit, i, out = heapq.heappop(queue)
        if i == len(roles) and LEGAL.match(out):
            return cost, audit, out
        ways = [(5, "I", 0, r) for r in "ua"] if len(out) < 2 * len(roles) + 2 else []
        if i < len(roles):
            ways.append((2, "D", 1, ""))
            if faults[i] in "-t":
                stay = 5 * (faults[i] == "t")
                ways += [(stay + 1, "R", 1, r) for r in "ua"] + [(stay, "K", 1, roles[i])] * (roles[i] != "?")
        for more, edit, step, role in ways:
            heapq.heappush(queue, (cost + more, audit + edit, i + step, out + role))


def test_repairs_equal_trying_every_edit():
    for n in range(4):
        for roles in itertools.product("sua?", repeat=n):
            for faults in itertools.product("-td", repeat=n):
                cost, audit, out = conversations.parse("".join(roles), "".join(faults))
                assert (cost, audit, out.replace(".", "")) == _cheapest(roles, faults)


# Turns made up for this test.
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi!"),
    (2, 5, "user", "One."), (2, 9, "user", "Two."),
    (3, None, "user", "First?"), (3, 4, "assistant", " \n"), (3, 4, None, None), (3, 6, "assistant", "Yes.\n"),
    (4, 1, "user", "Same."), (4, 1, "user", "Same."), (4, 2, "assistant", "It breaks o"),
    (None, 1, "assistant", "No conversation."),
    (5, 1, "user", ""),
]


def test_made_up_conversations(spark):
    rows = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn long, role string, text string, place string")
    plans, repaired = conversations.repair_conversations(rows)
    got = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (3, 0, 0, 0, 1, 1, "KR"),
        3: (1, 2, 0, 0, 3, 4, "KDDK"),
        4: (0, 0, 1, 1, 1, 6, "DDD"),
        5: (0, 1, 0, 0, 0, 2, "D"),
        None: (0, 0, 0, 0, 0, 2, "D"),
    }
    texts = {}
    for r in sorted(repaired.collect(), key=lambda r: (r.conv_id, r.step)):
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert texts == {
        1: ["system:Be kind.", "user:Hello.", "assistant:Hi!"],
        2: ["user:One.", "assistant:Two."],
        3: ["user:First?", "assistant:Yes.\n"],
    }
    digests = {r.conv_id: r.sha256 for r in conversations.digest_conversations(repaired).collect()}
    assert digests == {c: hashlib.sha256("\n".join(lines).encode()).hexdigest() for c, lines in texts.items()}


def test_long_and_absent_conversations(spark):
    turns = [(7, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(9_000)]
    schema = "conv_id long, turn long, role string, text string"
    plans, repaired = conversations.repair_conversations(spark.createDataFrame(turns, schema))
    assert plans.select("cost", "audit").first() == (0, "K" * 9_000) and repaired.count() == 9_000
    plans, repaired = conversations.repair_conversations(spark.createDataFrame([], schema))
    assert plans.count() == repaired.count() == conversations.digest_conversations(repaired).count() == 0
