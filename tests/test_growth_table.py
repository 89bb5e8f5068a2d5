"""Merging point batches into the stored growth map, and facet counts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from table_folders import data_root
from topicatlas.plans import growth_table
from topicatlas.streaming import facets, growth_stream

HERE = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _sql(rel):
    with open(os.path.join(HERE, "topicatlas", rel)) as f:
        return f.read()


def _tables(spark, root):
    return [spark.read.parquet(os.path.join(root, f"{t}.parquet"))
            for t in ("map_points", "abstract_meta", "cluster_labels", "topic_counts")]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_batches_in_any_order_give_the_growth_map(spark, folder):
    root = os.path.join(data_root(), folder)
    points, meta, labels, counts = _tables(spark, root)
    work = tempfile.mkdtemp(prefix="merge-", dir=spark.conf.get("spark.checkpoint.dir", None))
    path = os.path.join(work, "table")
    # Three batches by a hash of row_ord, merged newest-hash first, the last one twice.
    batches = [points.where(F.pmod(F.xxhash64("row_ord"), F.lit(3)) == i) for i in (2, 0, 1, 1)]
    for b in batches:
        growth_table.merge_points(spark, path, b, meta, labels, counts, os.path.join(work, "staging"), buckets=8)
    table = growth_table.read_table(spark, path)
    assert table.count() == table.select("title").distinct().count()
    assert_same_rows(growth_table.published(table), root, _sql("plans/growth_map.sql"))


def test_repeat_merge_changes_nothing(spark):
    root = os.path.join(data_root(), "odd")
    points, meta, labels, counts = _tables(spark, root)
    work = tempfile.mkdtemp(prefix="merge-", dir=spark.conf.get("spark.checkpoint.dir", None))
    path = os.path.join(work, "table")
    staging = os.path.join(work, "staging")
    growth_table.merge_points(spark, path, points, meta, labels, counts, staging, buckets=4)
    before = sorted(map(tuple, growth_table.read_table(spark, path).collect()), key=repr)
    # No bucket count given: the table's own count (4) must be used, not the session's.
    growth_table.merge_points(spark, path, points, meta, labels, counts, staging)
    after = sorted(map(tuple, growth_table.read_table(spark, path).collect()), key=repr)
    assert before == after


@pytest.mark.parametrize("stop", ["before the write", "before the write is complete", "after the write"])
def test_a_merge_that_stops_loses_nothing(spark, monkeypatch, stop):
    root = os.path.join(data_root(), "odd")
    points, *static = _tables(spark, root)
    work = tempfile.mkdtemp(prefix="merge-", dir=spark.conf.get("spark.checkpoint.dir", None))
    path, staging = os.path.join(work, "table"), os.path.join(work, "staging")
    early = F.pmod(F.xxhash64("row_ord"), F.lit(2)) == 0
    growth_table.merge_points(spark, path, points.where(early), *static, staging, buckets=4)
    before = sorted(map(tuple, growth_table.read_table(spark, path).collect()), key=repr)
    write = growth_table.write_version

    def stopped(rows, target):
        if stop != "before the write":
            write(rows, target)
        if stop == "before the write is complete":
            # What a stop leaves: some buckets in place, others missing, no mark of success.
            os.remove(os.path.join(target, "version=1", "_SUCCESS"))
            first = next(n for n in sorted(os.listdir(os.path.join(target, "version=1"))) if n.startswith("title_bucket="))
            os.rename(os.path.join(target, "version=1", first), os.path.join(work, "missing"))
        raise RuntimeError("stopped")

    monkeypatch.setattr(growth_table, "write_version", stopped)
    with pytest.raises(RuntimeError, match="stopped"):
        growth_table.merge_points(spark, path, points.where(~early), *static, staging)
    if stop != "after the write":
        assert sorted(map(tuple, growth_table.read_table(spark, path).collect()), key=repr) == before
    monkeypatch.undo()
    growth_table.merge_points(spark, path, points.where(~early), *static, staging)
    assert_same_rows(growth_table.published(growth_table.read_table(spark, path)), root, _sql("plans/growth_map.sql"))
    replaced = growth_table.replaced_folders(spark, path)
    assert replaced and all("version=0" in f or "version=1" in f for f in replaced)


def test_points_stream_into_the_growth_map(spark):
    root = os.path.join(data_root(), "sf0.001")
    points, *static = _tables(spark, root)
    work = tempfile.mkdtemp(prefix="stream-", dir=spark.conf.get("spark.checkpoint.dir", None))
    arrivals, path = os.path.join(work, "arrivals"), os.path.join(work, "table")
    for part in range(2):
        # The stream stops after the first part and is started again for the second.
        points.where(F.pmod(F.xxhash64("row_ord"), F.lit(2)) == part).write.mode("append").parquet(arrivals)
        stream = spark.readStream.schema(points.schema).parquet(arrivals)
        growth_stream.start_growth_stream(stream, *static, path, os.path.join(work, "checkpoint")).awaitTermination()
    assert_same_rows(growth_table.published(growth_table.read_table(spark, path)), root, _sql("plans/growth_map.sql"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_facet_counts_match_sql(spark, folder):
    root = os.path.join(data_root(), folder)
    meta = spark.read.parquet(os.path.join(root, "abstract_meta.parquet"))
    assert_same_rows(facets.facet_counts(meta), root, _sql("streaming/facet_counts.sql"))
