"""Grid nearest-neighbour search against brute force."""

from __future__ import annotations

import os
import random
import tempfile

import pytest

from compare import assert_same_rows
from table_folders import data_root
from topicatlas.operators import neighbors
from topicatlas.plans import workspace

HERE = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _sql(rel):
    with open(os.path.join(HERE, "topicatlas", rel)) as f:
        return f.read()


def _brute(rows, k):
    out = set()
    for t, x, y in rows:
        if x is None or y is None:
            continue
        d = sorted(
            (((x - a) * (x - a) + (y - b) * (y - b)) ** 0.5, u)
            for u, a, b in rows
            if u != t and a is not None and b is not None
        )
        for r, (dist, u) in enumerate(d[:k], 1):
            out.add((t, r, u, round(dist, 9)))
    return out


def _run(spark, rows, k):
    df = spark.createDataFrame(rows, "title string, x double, y double")
    work = tempfile.mkdtemp(prefix="nn-", dir=spark.conf.get("spark.checkpoint.dir", None))
    got = neighbors.nearest_neighbors(df, k, os.path.join(work, "run"))
    return {(r.title, r.rank, r.neighbor, round(r.distance, 9)) for r in got.collect()}


def test_random_points_with_dense_spot_and_shared_locations(spark):
    rnd = random.Random(7)
    rows = [(f"t{i:04d}", rnd.uniform(-100, 100), rnd.uniform(-100, 100)) for i in range(300)]
    # A third of the points in a tiny dense spot, and twenty at one location.
    rows += [(f"d{i:04d}", rnd.uniform(0, 0.01), rnd.uniform(0, 0.01)) for i in range(160)]
    rows += [(f"s{i:02d}", 5.0, 5.0) for i in range(20)]
    rows += [("no-y", 1.0, None), ("far", 1e6, -1e6)]
    assert _run(spark, rows, 5) == _brute(rows, 5)


@pytest.mark.parametrize("n", [1, 2, 4, 7])
def test_fewer_points_than_k(spark, n):
    rows = [(f"p{i}", float(i), float(i % 2)) for i in range(n)]
    assert _run(spark, rows, 5) == _brute(rows, 5)


def test_points_on_a_line(spark):
    rows = [(f"l{i:03d}", float(i), float(i)) for i in range(120)]
    assert _run(spark, rows, 5) == _brute(rows, 5)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_growth_map_neighbors_match_sql(spark, folder):
    root = os.path.join(data_root(), folder)
    work = tempfile.mkdtemp(prefix="nn-", dir=spark.conf.get("spark.checkpoint.dir", None))
    got = neighbors.nearest_neighbors(workspace.growth_map_view(spark, root), 5, os.path.join(work, "run"))
    sql = "WITH growth_map AS (" + _sql("plans/growth_map.sql") + ")\n" + _sql("operators/nearest_neighbors.sql")
    assert_same_rows(got, root, sql)
