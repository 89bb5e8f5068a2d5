"""Jobs that build the maps and their per-column steps.

Each job takes the Spark session and the folder holding the input tables,
and returns a DataFrame.  Jobs that publish a table write it under the
session's shared folder and return what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicatlas import tables
from topicatlas.functions.scalars import (
    NOT_AVAILABLE,
    UNKNOWN_CLUSTER,
    UNTITLED,
    clamp,
    clamp_scale,
    collapse_whitespace,
    fallback_label,
    fill_blank,
    fill_int,
    fill_zero,
    nan_to_null,
    round_coord,
    trend_label,
    zero_pad,
)
from topicatlas.operators import joins, projections
from topicatlas.operators.dedup import first_value_per_key
from topicatlas.plans import maps, workspace
from topicatlas.sources.sinks import export_json, read_json_records


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return tables.read_table(spark, root, name)


def topic_map(spark: SparkSession, root: str) -> DataFrame:
    """The topic map, written once as a reusable table and read back."""
    return workspace.topic_map_table(spark, root)


def growth_map(spark: SparkSession, root: str) -> DataFrame:
    """The growth map, written once as a reusable table and read back."""
    return workspace.growth_map_view(spark, root)


def topic_chart(spark: SparkSession, root: str) -> DataFrame:
    """The topic map's points with the fields that a chart reads."""
    return projections.chart_fields(workspace.topic_map_table(spark, root))


def growth_chart(spark: SparkSession, root: str) -> DataFrame:
    """The growth map's points with the fields that a chart reads."""
    return projections.chart_fields(workspace.growth_map_view(spark, root))


def _exported(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = tables.new_output_dir(spark, name)
    export_json(df, path)
    return read_json_records(spark, path, df.schema)


def growth_map_export(spark: SparkSession, root: str) -> DataFrame:
    """The growth map as JSON records (one per document), read back from the export."""
    return _exported(spark, workspace.growth_map_view(spark, root), "growth_map_json")


def topic_map_export(spark: SparkSession, root: str) -> DataFrame:
    """The topic map as JSON records (one per map row), read back from the export."""
    return _exported(spark, workspace.topic_map_table(spark, root), "topic_map_json")


POINT_META_COLUMNS = [
    "row_ord",
    "row_id",
    "title",
    "abstract",
    "x",
    "y",
    "topic_id",
    "topic_key",
    "years",
    "session_title",
    "session_type",
]


def _points(spark, root):
    return _t(spark, root, tables.POINTS).select(
        "row_ord",
        "title",
        "abstract",
        nan_to_null("x").alias("x"),
        nan_to_null("y").alias("y"),
        "topic_id",
        "topic_key",
    )


def _metadata(spark, root):
    return _t(spark, root, tables.METADATA).select(
        "row_id",
        "title",
        "abstract",
        nan_to_null("years").alias("years"),
        "session_title",
        "session_type",
    )


def join_points_metadata_inner(spark: SparkSession, root: str) -> DataFrame:
    """Points paired with same-title metadata rows; metadata wins overlaps; unmatched dropped."""
    j = joins.join_prefer_right(
        _points(spark, root), _metadata(spark, root), "title", hot_key_rows=maps.HOT_KEY_ROWS, spread_by="row_id"
    )
    return j.select(*POINT_META_COLUMNS)


def join_points_metadata_left(spark: SparkSession, root: str) -> DataFrame:
    """Every point with its same-title metadata rows; the point wins overlaps."""
    j = joins.join_prefer_left(
        _points(spark, root), _metadata(spark, root), "title", hot_key_rows=maps.HOT_KEY_ROWS, spread_by="row_ord"
    )
    return j.select(*POINT_META_COLUMNS)


def attach_topic_names(spark: SparkSession, root: str) -> DataFrame:
    """Points with their generated names by (title, topic), null ids as 0."""
    p = _t(spark, root, tables.POINTS).select("row_ord", "title", "topic_id")
    return joins.attach_topic_names(p, _t(spark, root, tables.TOPIC_NAMES)).select(
        "row_ord", "title", "topic_id", "topic_name"
    )


def attach_cluster_labels(spark: SparkSession, root: str) -> DataFrame:
    """Points with every cluster label of the same title."""
    p = _t(spark, root, tables.POINTS).select("row_ord", "title")
    labels = _t(spark, root, tables.CLUSTER_LABELS).select(
        F.col("row_ord").alias("label_ord"), "title", "cluster_label"
    )
    return joins.attach_cluster_labels(p, labels).select("row_ord", "label_ord", "title", "cluster_label")


def attach_growth(spark: SparkSession, root: str) -> DataFrame:
    """Each point's topic growth (0 without counts)."""
    p = _t(spark, root, tables.POINTS).select("row_ord", "topic_id")
    return joins.attach_growth(p, _t(spark, root, tables.TOPIC_COUNTS)).select("row_ord", "topic_id", "growth")


def first_per_title(spark: SparkSession, root: str) -> DataFrame:
    """The first point of each title."""
    return maps.first_points(_t(spark, root, tables.POINTS))


def first_metadata_per_title(spark: SparkSession, root: str) -> DataFrame:
    """The first metadata row of each title."""
    return maps.first_metadata(_t(spark, root, tables.METADATA))


def topic_codes(spark: SparkSession, root: str) -> DataFrame:
    """Filled topic id and zero-padded code per point."""
    p = _t(spark, root, tables.POINTS)
    return p.select("row_ord", fill_zero("topic_id").alias("topic_id"), zero_pad("topic_id").alias("topic_code"))


def years_filled(spark: SparkSession, root: str) -> DataFrame:
    """Whole-number year per metadata row, 0 when missing."""
    return _t(spark, root, tables.METADATA).select("row_id", fill_int("years").alias("year"))


def topic_growth(spark: SparkSession, root: str) -> DataFrame:
    """Signed growth per counted topic, raw and filled."""
    return joins.topic_growth(_t(spark, root, tables.TOPIC_COUNTS))


def fallback_topic_names(spark: SparkSession, root: str) -> DataFrame:
    """A display name per names row, built from the topic number when missing."""
    n = _t(spark, root, tables.TOPIC_NAMES)
    tid = fill_zero("topic_id")
    return n.select("title", tid.alias("topic_id"), fallback_label("topic_name", tid).alias("display_name"))


def blank_text_fill(spark: SparkSession, root: str) -> DataFrame:
    """Placeholders for null or empty metadata text fields."""
    m = _t(spark, root, tables.METADATA)
    return m.select(
        "row_id",
        fill_blank("title", UNTITLED).alias("title"),
        fill_blank("session_title", NOT_AVAILABLE).alias("session_title"),
        fill_blank("session_type", NOT_AVAILABLE).alias("session_type"),
    )


def rounded_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Coordinates rounded to four places, ties to even."""
    p = _t(spark, root, tables.POINTS)
    return p.select("row_ord", round_coord("x").alias("x4"), round_coord("y").alias("y4"))


def collapsed_abstracts(spark: SparkSession, root: str) -> DataFrame:
    """Point abstracts with whitespace runs collapsed and ends trimmed."""
    p = _t(spark, root, tables.POINTS)
    return p.select("row_ord", collapse_whitespace("abstract").alias("abstract"))


def growth_color_scale(spark: SparkSession, root: str, lo: int = -25, hi: int = 25) -> DataFrame:
    """Growth clamped to [lo, hi] and placed on a 0-1 diverging scale."""
    g = joins.topic_growth(_t(spark, root, tables.TOPIC_COUNTS))
    return g.select(
        "topic_id",
        F.col("delta").alias("growth"),
        clamp("delta", lo, hi).cast("long").alias("clamped"),
        clamp_scale("delta", lo, hi).alias("position"),
    )


def growth_trend_labels(spark: SparkSession, root: str) -> DataFrame:
    """Arrow-and-size trend text per counted topic."""
    g = joins.topic_growth(_t(spark, root, tables.TOPIC_COUNTS))
    return g.select("topic_id", "growth", trend_label("growth").alias("trend"))


def cluster_label_fill(spark: SparkSession, root: str) -> DataFrame:
    """The first cluster label of each title, or 'Unknown Cluster'."""
    labels = _t(spark, root, tables.CLUSTER_LABELS)
    first = first_value_per_key(labels, "title", "row_ord", "cluster_label")
    return first.select("title", F.coalesce("cluster_label", F.lit(UNKNOWN_CLUSTER)).alias("cluster_label"))


GROWTH_MAP_SCHEMA = T.StructType(
    [
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("cluster_label", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("session_title", T.StringType()),
        T.StructField("session_type", T.StringType()),
        T.StructField("growth", T.LongType()),
        T.StructField("year", T.LongType()),
        T.StructField("abstract", T.StringType()),
    ]
)
