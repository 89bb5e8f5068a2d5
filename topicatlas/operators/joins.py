"""Document joins.

Every join here matches null keys with each other, as the source exports
were joined, and resolves overlapping columns per column: the winning side
keeps its value even when that value is null.

Keys are wrapped in a struct (`null_safe_key`); plain equality on the
struct matches nulls, and the join and any preceding aggregate on the same
struct share one hash partitioning.

Titles are free text and a few of them (null, empty, boilerplate) can hold a
large share of the rows.  `skew_join` splits such hot keys over several
tasks: rows of the split side are spread by a stable hash, and the other
side's rows for that key are copied to every piece.  The multiplicity of
the result is unchanged, and for left joins every left row still appears
exactly once when it has no partner.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicatlas.functions.scalars import fill_zero, null_safe_key

JOIN_KEY = "_jk"
SALT = "_salt"
MAX_PIECES = 4096


def _keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def hot_keys(df: DataFrame, key: Column, hot_key_rows: int) -> DataFrame:
    """Keys holding more than `hot_key_rows` rows, with the pieces to split them into.

    The result has at most rows(df) / hot_key_rows entries, so it can be
    broadcast: its size is bounded by construction, not by assumption.
    The count is a partial aggregate and never gathers a key in one task.
    """
    return (
        df.groupBy(key.alias(JOIN_KEY))
        .count()
        .where(F.col("count") > F.lit(hot_key_rows))
        .select(
            JOIN_KEY,
            F.least(F.ceil(F.col("count") / F.lit(hot_key_rows)), F.lit(MAX_PIECES))
            .cast("int")
            .alias("_pieces"),
        )
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    left_key: Column,
    right_key: Column,
    how: str = "inner",
    hot_key_rows: int | None = None,
    split: str = "left",
    spread_by: str | Sequence[str] | None = None,
    condition=None,
) -> DataFrame:
    """Equi-join on struct keys, splitting hot keys of the `split` side.

    `left_key`/`right_key` are struct columns compared with plain equality.
    With `hot_key_rows=None` this is an ordinary shuffle (or broadcast) join.
    Otherwise keys with more than `hot_key_rows` rows on the split side are
    spread over pieces by a hash of `spread_by` (a unique column keeps the
    pieces even and stable across task retries), and the other side's rows
    for those keys are copied into each piece.  A left join must split its
    left side so that unmatched left rows are not copied.
    `condition(l, r)` may add a non-equi condition on the two sides.
    The join key columns are dropped from the result.
    """
    l = left.withColumn(JOIN_KEY, left_key)
    r = right.withColumn(JOIN_KEY, right_key)
    if hot_key_rows is None:
        cond = l[JOIN_KEY] == r[JOIN_KEY]
        if condition is not None:
            cond = cond & condition(l, r)
        return l.join(r, cond, how).drop(l[JOIN_KEY]).drop(r[JOIN_KEY])
    if how == "left" and split != "left":
        raise ValueError("a left join can only split its left side")
    big, small = (l, r) if split == "left" else (r, l)
    spread = _keys(spread_by) if spread_by else big.columns
    hot = F.broadcast(hot_keys(big, F.col(JOIN_KEY), hot_key_rows))
    big = (
        big.join(hot, JOIN_KEY, "left")
        .withColumn(
            SALT,
            F.when(
                F.col("_pieces").isNotNull(),
                F.pmod(F.xxhash64(*[F.col(c) for c in spread]), F.col("_pieces")),
            )
            .otherwise(F.lit(0))
            .cast("int"),
        )
        .drop("_pieces")
    )
    small = (
        small.join(hot, JOIN_KEY, "left")
        .withColumn(
            SALT,
            F.explode(
                F.when(F.col("_pieces").isNotNull(), F.sequence(F.lit(0), F.col("_pieces") - 1))
                .otherwise(F.array(F.lit(0)))
            ),
        )
        .drop("_pieces")
    )
    l, r = (big, small) if split == "left" else (small, big)
    cond = (l[JOIN_KEY] == r[JOIN_KEY]) & (l[SALT] == r[SALT])
    if condition is not None:
        cond = cond & condition(l, r)
    return (
        l.join(r, cond, how)
        .drop(l[JOIN_KEY])
        .drop(r[JOIN_KEY])
        .drop(l[SALT])
        .drop(r[SALT])
    )


def join_prefer_right(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    hot_key_rows: int | None = None,
    spread_by: str | Sequence[str] | None = None,
) -> DataFrame:
    """Inner join, null keys matching; overlapping columns take the right value.

    Repeated keys multiply.  Hot keys of the right side can be split with
    `hot_key_rows` (the right side is the large metadata table).
    """
    on = _keys(on)
    overlap = [c for c in left.columns if c in right.columns and c not in on]
    lsel = left.drop(*overlap)
    rkeys = [f"_r_{c}" for c in on]
    r = right.select(*[F.col(c).alias(n) for c, n in zip(on, rkeys)], *[c for c in right.columns if c not in on])
    joined = skew_join(
        lsel,
        r,
        null_safe_key(*on),
        null_safe_key(*rkeys),
        "inner",
        hot_key_rows=hot_key_rows,
        split="right",
        spread_by=spread_by,
    )
    return joined.drop(*rkeys)


def join_prefer_left(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    hot_key_rows: int | None = None,
    spread_by: str | Sequence[str] | None = None,
) -> DataFrame:
    """Left join, null keys matching; overlapping columns keep the left value.

    A left row without partner appears once with nulls for the right columns.
    """
    on = _keys(on)
    overlap = [c for c in right.columns if c in left.columns and c not in on]
    rkeys = [f"_r_{c}" for c in on]
    r = right.select(
        *[F.col(c).alias(n) for c, n in zip(on, rkeys)],
        *[c for c in right.columns if c not in on and c not in overlap],
    )
    joined = skew_join(
        left,
        r,
        null_safe_key(*on),
        null_safe_key(*rkeys),
        "left",
        hot_key_rows=hot_key_rows,
        split="left",
        spread_by=spread_by,
    )
    return joined.drop(*rkeys)


def attach_topic_names(
    points: DataFrame,
    names: DataFrame,
    title: str = "title",
    topic: str = "topic_id",
    name: str = "topic_name",
    hot_key_rows: int | None = None,
    spread_by: str | Sequence[str] | None = None,
) -> DataFrame:
    """Left join on (title, topic) with null topic ids read as 0 on both sides.

    Each matching names row gives its own row; points without one keep a
    single row with a null name.  The join is keyed on the title alone with
    the topic as an extra condition, so it shares the title partitioning of
    the metadata join that follows in the topic map.
    """
    p = points.withColumn(topic, fill_zero(topic))
    n = names.select(
        F.col(title).alias("_n_title"),
        fill_zero(topic).alias("_n_topic"),
        F.col(name),
    )
    return skew_join(
        p,
        n,
        null_safe_key(title),
        null_safe_key("_n_title"),
        "left",
        hot_key_rows=hot_key_rows,
        split="left",
        spread_by=spread_by,
        condition=lambda l, r: l[topic] == r["_n_topic"],
    ).drop("_n_title", "_n_topic")


def attach_cluster_labels(
    points: DataFrame,
    labels: DataFrame,
    title: str = "title",
    hot_key_rows: int | None = None,
    spread_by: str | Sequence[str] | None = None,
) -> DataFrame:
    """Left join on title alone; repeats multiply, unmatched points keep one row."""
    return join_prefer_left(points, labels, title, hot_key_rows=hot_key_rows, spread_by=spread_by)


def topic_growth(
    counts: DataFrame,
    topic: str = "topic_id",
    past: str = "past_count",
    present: str = "present_count",
) -> DataFrame:
    """Per-topic signed growth: `delta` (null if a count is null) and `growth` (null as 0)."""
    delta = F.col(present) - F.col(past)
    return counts.select(
        F.col(topic), delta.alias("delta"), F.coalesce(delta, F.lit(0).cast("long")).alias("growth")
    )


def attach_growth(
    df: DataFrame,
    counts: DataFrame,
    topic: str = "topic_id",
    past: str = "past_count",
    present: str = "present_count",
) -> DataFrame:
    """Left join to per-topic growth, computed once per topic before the join.

    Null topic ids match nothing.  Growth is 0 without a counts row or with a
    null count.  The per-topic table has one row per topic; the planner
    broadcasts it only while its measured size stays under
    `spark.sql.autoBroadcastJoinThreshold`, and shuffles otherwise.
    """
    g = topic_growth(counts, topic, past, present).select(
        F.col(topic).alias("_g_topic"), F.col("growth").alias("_g_growth")
    )
    out = df.join(g, df[topic] == g["_g_topic"], "left")
    return out.withColumn("growth", F.coalesce(F.col("_g_growth"), F.lit(0).cast("long"))).drop(
        "_g_topic", "_g_growth"
    )
