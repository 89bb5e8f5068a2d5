"""The two prepared maps.

Topic map: every point paired with every metadata row of its title and every
name row of its (title, topic); repeats multiply, as the exports were joined.

Growth map: one row per distinct point title, from the title's first point,
first metadata row and first cluster label, plus its topic's growth.

Plan notes
----------
* Growth map: each document input is reduced to its first row per title
  *before* joining.  A title occurring a, b and c times would otherwise build
  a*b*c joined rows to keep one.  The reduction is a partial aggregate on a
  null-safe struct key, and the joins that follow use the same key, so each
  input is shuffled exactly once and the joins need no further exchange.
* Topic map: names are attached to points first (points and names are both
  per-document), then the result meets metadata on the title.  Both joins
  key on the title alone, so they share one partitioning.  Hot titles
  (null, boilerplate) can be split with `hot_key_rows`; the fan-out itself
  is the result and cannot be avoided.
* Per-topic growth is computed once per topic and joined by topic id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicatlas.functions.scalars import (
    UNKNOWN_CLUSTER,
    as_whole_number,
    collapse_whitespace,
    fallback_label,
    fill_int,
    fill_zero,
    nan_to_null,
    round_coord,
    zero_pad,
)
from topicatlas.operators.dedup import keep_first
from topicatlas.operators.joins import attach_growth, attach_topic_names, join_prefer_right

TOPIC_MAP_COLUMNS = [
    "x",
    "y",
    "topic_code",
    "topic_key",
    "year",
    "topic_name",
    "title",
    "abstract",
    "session_title",
    "session_type",
]

GROWTH_MAP_COLUMNS = [
    "x",
    "y",
    "cluster_label",
    "title",
    "session_title",
    "session_type",
    "growth",
    "year",
    "abstract",
]


# Rows of one title a join task takes before the title is split over several
# tasks.  Each pairs with all rows that the other table has of the title, so a few
# thousand on both sides already make millions of results.  A split copies the
# other table's rows once for this many, a thousandth of the pairs.
HOT_KEY_ROWS = 1_000

def topic_map(
    points: DataFrame,
    metadata: DataFrame,
    topic_names: DataFrame,
    hot_key_rows: int | None = None,
    keep_order: bool = False,
) -> DataFrame:
    """The topic map (ten columns), duplicates multiplying.

    Points without metadata of the same title are dropped; null titles match
    each other.  Topic ids are filled with 0; the topic code is the filled id
    padded to two digits; years are truncated with missing as 0; a missing
    name becomes 'Topic N'.  Title, abstract and session fields come from the
    metadata row.  With `keep_order` the point's `row_ord` and the metadata
    `row_id` are kept, to identify each pair.
    """
    p = points.select(
        "row_ord",
        "title",
        nan_to_null("x").alias("x"),
        nan_to_null("y").alias("y"),
        fill_zero("topic_id").alias("topic_id"),
        "topic_key",
    )
    named = attach_topic_names(
        p, topic_names, hot_key_rows=hot_key_rows, spread_by="row_ord"
    )
    m = metadata.select(
        "row_id",
        "title",
        fill_int("years").alias("year"),
        "abstract",
        "session_title",
        "session_type",
    )
    joined = join_prefer_right(named, m, "title", hot_key_rows=hot_key_rows, spread_by="row_id")
    cols = [
        F.col("x"),
        F.col("y"),
        zero_pad("topic_id").alias("topic_code"),
        F.col("topic_key"),
        F.col("year"),
        fallback_label("topic_name", "topic_id").alias("topic_name"),
        F.col("title"),
        F.col("abstract"),
        F.col("session_title"),
        F.col("session_type"),
    ]
    if keep_order:
        cols = [F.col("row_ord"), F.col("row_id")] + cols
    return joined.select(*cols)


def first_points(points: DataFrame, key_col: str | None = None) -> DataFrame:
    """The first point (lowest row_ord) of each title, NaN coordinates as null."""
    p = points.select(
        "row_ord",
        "title",
        "abstract",
        nan_to_null("x").alias("x"),
        nan_to_null("y").alias("y"),
        "topic_id",
        "topic_key",
    )
    return keep_first(p, "title", "row_ord", key_col=key_col)


def first_metadata(metadata: DataFrame, key_col: str | None = None, with_abstract: bool = True) -> DataFrame:
    """The first metadata row (lowest row_id) of each title, NaN years as null.

    Without abstracts, the long texts are neither read nor shuffled.
    """
    m = metadata.select(
        "row_id",
        "title",
        *(["abstract"] if with_abstract else []),
        nan_to_null("years").alias("years"),
        "session_title",
        "session_type",
    )
    return keep_first(m, "title", "row_id", key_col=key_col)


def first_labels(cluster_labels: DataFrame, key_col: str | None = None) -> DataFrame:
    """The first cluster-label row (lowest row_ord) of each title."""
    return keep_first(cluster_labels.select("row_ord", "title", "cluster_label"), "title", "row_ord", key_col=key_col)


def growth_rows(
    first_pts: DataFrame,
    metadata: DataFrame,
    cluster_labels: DataFrame,
    topic_counts: DataFrame,
    keep_point_order: bool = False,
) -> DataFrame:
    """Growth-map rows for points that are already one per title.

    Shared by the batch build, merges and the streaming upsert: the row of a
    title depends only on its first point and the static tables.
    `first_pts` must carry the null-safe key column `_pk`.
    """
    meta = first_metadata(metadata, key_col="_mk", with_abstract=False).select(
        "_mk", "years", "session_title", "session_type"
    )
    labels = first_labels(cluster_labels, key_col="_lk").select("_lk", "cluster_label")
    joined = (
        first_pts.join(meta, first_pts["_pk"] == meta["_mk"], "left")
        .join(labels, first_pts["_pk"] == labels["_lk"], "left")
    )
    joined = attach_growth(joined, topic_counts)
    cols = [
        round_coord("x").alias("x"),
        round_coord("y").alias("y"),
        F.coalesce(F.col("cluster_label"), F.lit(UNKNOWN_CLUSTER)).alias("cluster_label"),
        F.col("title"),
        F.col("session_title"),
        F.col("session_type"),
        F.col("growth"),
        as_whole_number("years").alias("year"),
        collapse_whitespace("abstract").alias("abstract"),
    ]
    if keep_point_order:
        cols.append(F.col("row_ord").alias("point_ord"))
        cols.append(F.col("topic_id"))
    return joined.select(*cols)


def growth_map(
    points: DataFrame,
    metadata: DataFrame,
    cluster_labels: DataFrame,
    topic_counts: DataFrame,
    keep_point_order: bool = False,
) -> DataFrame:
    """The growth map: one row per distinct point title (nine columns).

    With `keep_point_order` the first point's `row_ord` (as `point_ord`) and
    raw `topic_id` are kept too, for merges and per-topic reports.
    """
    return growth_rows(
        first_points(points, key_col="_pk"),
        metadata,
        cluster_labels,
        topic_counts,
        keep_point_order=keep_point_order,
    )
