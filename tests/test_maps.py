"""The two maps against their SQL statements, on every small table folder."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from table_folders import data_root
from topicatlas.plans import maps, workspace

PLANS = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "topicatlas", "plans")
FOLDERS = ("sf0.001", "sf0.01", "odd")


def _sql(name: str) -> str:
    with open(os.path.join(PLANS, name)) as f:
        return f.read()


@pytest.mark.parametrize("folder", FOLDERS)
def test_topic_map_matches_sql(spark, folder):
    root = os.path.join(data_root(), folder)
    df = workspace.build_topic_map(spark, root)
    assert df.columns == maps.TOPIC_MAP_COLUMNS
    assert_same_rows(df, root, _sql("topic_map.sql"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_topic_map_with_hot_key_split_is_unchanged(spark, folder):
    root = os.path.join(data_root(), folder)
    df = workspace.build_topic_map(spark, root, hot_key_rows=2)
    assert_same_rows(df, root, _sql("topic_map.sql"))


def test_pairs_of_a_repeated_title_are_built_in_several_tasks(spark, tasks_kept):
    text = F.lit("same").alias
    points = spark.range(20).select(
        F.col("id").alias("row_ord"), text("title"), F.lit(0.0).alias("x"), F.lit(0.0).alias("y"), F.lit(1).cast("long").alias("topic_id"), text("topic_key")
    )
    metadata = spark.range(8000).select(
        F.col("id").alias("row_id"), text("title"), F.lit(2019.0).alias("years"), text("abstract"), text("session_title"), text("session_type")
    )
    names = points.where("row_ord = 0").select("title", "topic_id", text("topic_name"))
    built = maps.topic_map(points, metadata, names, hot_key_rows=maps.HOT_KEY_ROWS)
    tasks = [r["count"] for r in built.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 20 * 8000
    assert max(tasks) < 0.7 * sum(tasks)


@pytest.mark.parametrize("folder", FOLDERS)
def test_growth_map_matches_sql(spark, folder):
    root = os.path.join(data_root(), folder)
    df = workspace.build_growth_map(spark, root)
    assert df.columns == maps.GROWTH_MAP_COLUMNS
    assert_same_rows(df, root, _sql("growth_map.sql"))


def test_growth_map_one_row_per_title(spark):
    root = os.path.join(data_root(), "odd")
    df = workspace.build_growth_map(spark, root)
    assert df.count() == df.select("title").distinct().count()
