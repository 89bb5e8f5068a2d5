"""Prepared maps written once per input folder and reused by later queries.

Building a map is the expensive step (shuffles and joins over every
document table); exploring it is cheap.  The first query that needs a map
writes it as Parquet to the shared folder, and later queries in the same
application read that table instead of rebuilding it.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from topicatlas import tables
from topicatlas.plans import maps
from topicatlas.sources.sinks import materialize

_lock = threading.Lock()
_written: dict[tuple, str] = {}

INPUTS = (tables.POINTS, tables.METADATA, tables.TOPIC_NAMES, tables.CLUSTER_LABELS, tables.TOPIC_COUNTS)


def input_state(spark: SparkSession, root: str) -> tuple:
    """Path, size and modification time of every file that the maps are built from."""
    conf, found = spark.sparkContext._jsc.hadoopConfiguration(), []
    for name in INPUTS:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(tables.table_path(root, name))
        files = path.getFileSystem(conf)
        if files.exists(path):
            found += [(str(f.getPath()), f.getLen(), f.getModificationTime()) for f in files.listStatus(path)]
    return tuple(sorted(found))


def prepared(spark: SparkSession, root: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table `name` for input folder `root`, built and written on first use and again when an input changes."""
    key = (spark.sparkContext.applicationId, input_state(spark, root), name)
    with _lock:
        path = _written.get(key)
        if path is None:
            path = tables.new_output_dir(spark, name)
            materialize(build(), path)
            _written[key] = path
    return spark.read.parquet(path)


def build_topic_map(spark: SparkSession, root: str, hot_key_rows: int | None = maps.HOT_KEY_ROWS) -> DataFrame:
    return maps.topic_map(
        tables.read_table(spark, root, tables.POINTS),
        tables.read_table(spark, root, tables.METADATA),
        tables.read_table(spark, root, tables.TOPIC_NAMES),
        hot_key_rows=hot_key_rows,
    )


def build_growth_map(spark: SparkSession, root: str, keep_point_order: bool = False) -> DataFrame:
    return maps.growth_map(
        tables.read_table(spark, root, tables.POINTS),
        tables.read_table(spark, root, tables.METADATA),
        tables.read_table(spark, root, tables.CLUSTER_LABELS),
        tables.read_table(spark, root, tables.TOPIC_COUNTS),
        keep_point_order=keep_point_order,
    )


def topic_map_table(spark: SparkSession, root: str) -> DataFrame:
    """The written topic map of `root`."""
    return prepared(spark, root, "topic_map", lambda: build_topic_map(spark, root))


def growth_map_table(spark: SparkSession, root: str) -> DataFrame:
    """The written growth map of `root`, with the first point's order and topic id.

    `point_ord` and `topic_id` are kept in the stored table for merges and
    per-topic reports; `growth_map_view` hides them.
    """
    return prepared(
        spark, root, "growth_map", lambda: build_growth_map(spark, root, keep_point_order=True)
    )


def growth_map_view(spark: SparkSession, root: str) -> DataFrame:
    """The growth map's nine published columns."""
    return growth_map_table(spark, root).select(*maps.GROWTH_MAP_COLUMNS)
