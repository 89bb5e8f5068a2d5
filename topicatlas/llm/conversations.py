"""Repairing the turn structure of conversations.

A conversation is an optional system turn, then user and assistant turns in
alternation, beginning with the user and ending with the assistant:

    conversation -> (nothing) | turns | system turns
    turns        -> user assistant | turns user assistant

A generalised LR parser reads the turns.  At each one it follows every edit
(keep it, change its role, delete it, insert turns before it) on a
graph-structured stack: stacks with equal tops go on as one, that of the least
cost, and of the first audit among equal costs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicatlas.llm.storage import write_and_reread
from topicatlas.operators.ordering import number_rows

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5
ROLES = {"s": "system", "u": "user", "a": "assistant"}

BLANK, DUPLICATE, TRUNCATED, SOUND = "b", "d", "t", "-"
WHITE_SPACE = r"\x20\x09-\x0D"
SEGMENT_TURNS = 4096  # of a conversation are put into one string first
BATCH_EDITS = 100_000

# The parser's tables: what a role leads to from a stack's top, and the
# reductions with the number of symbols they take off the stack.
SHIFT = {
    ("start", "s"): "system",
    ("start", "u"): "first user",
    ("system", "u"): "first user",
    ("first user", "a"): "first pair",
    ("turns", "u"): "next user",
    ("next user", "a"): "next pair",
}
REDUCE = {"first pair": 2, "next pair": 3}
ACCEPTED = {"start", "turns"}


class Stack(NamedTuple):
    """One stack with the edits that led to it; `rank` orders the audits of equal length so far."""

    symbols: tuple[str, ...]
    cost: int
    rank: int
    edits: str  # since the last turn
    roles: str  # of those edits; a point for a deletion
    before: Stack | None

    @property
    def order(self) -> tuple[int, int, str]:
        return self.cost, self.rank, self.edits


def _shift(stack: Stack, role: str, edit: str, cost: int) -> Stack | None:
    """The stack after a turn of `role`, with all reductions done."""
    top = SHIFT.get((stack.symbols[-1], role))
    if not top:
        return None
    symbols = (*stack.symbols, top)
    while symbols[-1] in REDUCE:
        symbols = (*symbols[: -REDUCE[symbols[-1]]], "turns")
    return stack._replace(symbols=symbols, cost=stack.cost + cost, edits=stack.edits + edit, roles=stack.roles + role)


def _merge(stacks: list[Stack | None]) -> list[Stack]:
    """One stack for each top, the first by cost and audit."""
    best: dict[str, Stack] = {}
    for stack in filter(None, stacks):
        top = stack.symbols[-1]
        if top not in best or stack.order < best[top].order:
            best[top] = stack
    return list(best.values())


def _insert(stacks: list[Stack]) -> list[Stack]:
    """`stacks` and all that inserted turns make of them."""
    found, last = stacks, []
    while found != last:
        last = found
        found = _merge([*last, *(_shift(s, role, INSERT, COSTS[INSERT]) for s in last for role in "ua")])
    return found


def _read(stack: Stack, role: str, fault: str) -> list[Stack | None]:
    """What the possible edits of one turn make of a stack."""
    deleted = stack._replace(cost=stack.cost + COSTS[DELETE], edits=stack.edits + DELETE, roles=stack.roles + ".")
    if fault in (BLANK, DUPLICATE):
        return [deleted]
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    changed = [_shift(stack, to, REROLE, COSTS[REROLE] + extra) for to in "ua"]
    return [deleted, _shift(stack, role, KEEP, COSTS[KEEP] + extra), *changed]


@lru_cache(100_000)
def parse(roles: str, faults: str) -> tuple[int, str, str]:
    """Cost, audit (the edits' initials) and resulting roles of the cheapest repair.

    `roles` and `faults` have one sign for each turn.  Of equally cheap repairs
    the one with the least audit wins.
    """
    stacks = [Stack(("start",), 0, 0, "", "", None)]
    for role, fault in zip(roles, faults, strict=True):
        # Audits that end with the same turn can't begin one another, so ranks order them from here on.
        stacks = _merge([s for stack in _insert(stacks) for s in _read(stack, role, fault)])
        ranks = {key: i for i, key in enumerate(sorted({(s.rank, s.edits) for s in stacks}))}
        stacks = [Stack(s.symbols, s.cost, ranks[s.rank, s.edits], "", "", s) for s in stacks]
    best = min((s for s in _insert(stacks) if s.symbols[-1] in ACCEPTED), key=lambda s: s.order)
    parts, stack = [], best
    while stack:
        parts.append((stack.edits, stack.roles))
        stack = stack.before
    return best.cost, "".join(p[0] for p in reversed(parts)), "".join(p[1] for p in reversed(parts))


def _find_faults(turns: DataFrame) -> DataFrame:
    """Adds each turn's first fault: blank, duplicate (role and text seen earlier) or truncated."""
    content = F.sha2(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    firsts = turns.groupBy("conv_id", content.alias("content")).agg(F.min("place").alias("_place"))
    firsts = firsts.select(F.col("conv_id").alias("_conv"), "_place")
    seen = turns.join(firsts, turns["conv_id"].eqNullSafe(firsts["_conv"]) & (turns["place"] == firsts["_place"]), "left")
    fault = (
        F.when(~F.col("text").rlike(f"[^{WHITE_SPACE}]"), BLANK)
        .when(F.col("_place").isNull(), DUPLICATE)
        .when(~F.col("text").rlike(rf"[.!?][{WHITE_SPACE}]*\z"), TRUNCATED)
        .otherwise(SOUND)
    )
    return seen.withColumn("fault", fault).drop("_conv", "_place")


def _outline(turns: DataFrame) -> DataFrame:
    """Per conversation the initials of its roles and its faults, one sign a turn."""
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin(*ROLES), initial).otherwise("?")
    segment = F.floor(F.col("place") / SEGMENT_TURNS).alias("segment")
    joined = lambda column, name: F.array_join(F.col(f"{column}.{name}"), "").alias(name)
    parts = turns.groupBy("conv_id", segment).agg(F.array_sort(F.collect_list(F.struct("place", initial.alias("initials"), F.col("fault").alias("faults")))).alias("own"))
    parts = parts.select("conv_id", F.struct("segment", joined("own", "initials"), joined("own", "faults")).alias("part"))
    whole = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list("part")).alias("parts"))
    return whole.select("conv_id", joined("parts", "initials"), joined("parts", "faults"))


def _repair(initials: pd.Series, faults: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([parse(*turns) for turns in zip(initials, faults)], columns=["cost", "audit", "roles"])


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns that a repair leaves: their step in the audit and the turn that each comes from."""
    signs = lambda text: np.frombuffer(text.encode(), "S1")
    for batch in batches:
        found, size = [], 0
        for i, (audit, roles) in enumerate(zip(batch["audit"].to_pylist(), batch["roles"].to_pylist())):
            edit = signs(audit)
            own, stays = edit != INSERT.encode(), np.flatnonzero(edit != DELETE.encode())
            found.append((np.full(len(stays), i), stays, np.where(own, np.cumsum(own) - 1, -1)[stays], edit[stays], signs(roles)[stays]))
            size += len(stays)
            if size > BATCH_EDITS or i == len(batch) - 1:
                rows, steps, places, edits, final = map(np.concatenate, zip(*found))
                arrays = [batch["conv_id"].take(pa.array(rows)), pa.array(steps), pa.array(places), pa.array(edits.astype(str)), pa.array(final.astype(str))]
                yield pa.RecordBatch.from_arrays(arrays, ["conv_id", "step", "place", "edit", "initial"])
                found, size = [], 0


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cheapest repair of every conversation.

    `turns` has conv_id, turn, role and text.  Turns count in the order of
    `turn`, nulls first, then of role and text.  Blank and repeated turns must
    go, and a turn that breaks off costs as much as an inserted one if it stays.

    Returns two tables.  The first has per conversation: gaps (missing turn
    numbers), the numbers of blank, duplicate, truncated and illegal (wrongly
    following) turns, cost and audit, the edits' initials.  The second has the
    repaired turns: conv_id, step (their order), role and text.

    A null role or text reads as one space, and rows with a null conv_id form
    one conversation.  A conversation without rows is in neither table, one
    without turns left only in the first.  Other columns are ignored.  However
    long a conversation is, its texts are spread over tasks; one task reads
    just two signs for each of its turns.
    """
    text = lambda name: F.coalesce(F.col(name), F.lit(" ")).alias(name)
    placed = number_rows(turns.select("conv_id", "turn", text("role"), text("text")), "conv_id", ["turn", "role", "text"])
    found = write_and_reread(_find_faults(placed), "turns")
    numbers = found.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    numbers = numbers.select(F.col("conv_id").alias("_conv"), F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"))
    repair = F.pandas_udf(_repair, "cost long, audit string, roles string")
    plans = _outline(found).withColumn("repair", repair("initials", "faults")).select("*", "repair.*")
    count = lambda column, pattern: F.regexp_count(column, F.lit(pattern)).cast("long")
    illegal = F.length("initials") - 1 - count("initials", "s(?=u)|u(?=a)|a(?=u)")
    plans = plans.join(numbers, plans["conv_id"].eqNullSafe(numbers["_conv"])).select(
        "conv_id", "gaps", count("faults", BLANK).alias("blank"), count("faults", DUPLICATE).alias("duplicate"),
        count("faults", TRUNCATED).alias("truncated"), illegal.alias("illegal"), "cost", "audit", "roles",
    )
    plans = write_and_reread(plans, "repairs")

    kind = dict(plans.dtypes)["conv_id"]
    edits = plans.select("conv_id", "audit", "roles").mapInArrow(_edits, f"conv_id {kind}, step long, place long, edit string, initial string")
    own = found.select(F.col("conv_id").alias("_conv"), F.col("place").alias("_place"), "role", "text")
    both = edits.join(own, edits["conv_id"].eqNullSafe(own["_conv"]) & (edits["place"] == own["_place"]), "left")
    names: Column = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
    role = F.when(F.col("edit") == KEEP, F.col("role")).otherwise(names[F.col("initial")])
    return plans.drop("roles"), both.select("conv_id", "step", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def digest_conversations(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's `role:text` lines: columns conv_id, sha256.

    Takes the repaired turns.  A conversation's lines stream through one task,
    which keeps none of them.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, done, names = None, ([], []), ["conv_id", "sha256"]
        for batch in batches:
            for conv, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
                line = f"{role}:{text}".encode()
                if now and now[0] == conv:
                    now[1].update(b"\n" + line)
                    continue
                if now:
                    done[0].append(now[0]), done[1].append(now[1].hexdigest())
                now = conv, hashlib.sha256(line)
            yield pa.RecordBatch.from_arrays([pa.array(done[0], batch["conv_id"].type), pa.array(done[1], pa.string())], names)
            done, kind = ([], []), batch["conv_id"].type
        if now:
            yield pa.RecordBatch.from_arrays([pa.array([now[0]], kind), pa.array([now[1].hexdigest()])], names)

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "step")
    return ordered.mapInArrow(digest, f"conv_id {dict(turns.dtypes)['conv_id']}, sha256 string")
